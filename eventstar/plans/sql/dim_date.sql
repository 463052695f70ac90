WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP) - INTERVAL 1 DAY,
                                     INTERVAL 1 DAY)) AS DATE) AS date_day
  FROM event_date_bounds WHERE start_date < end_date)
SELECT date_day AS date_id, date_day, dayofweek(date_day) + 1 AS day_of_week, strftime(date_day, '%A') AS day_of_week_name,
       dayofmonth(date_day) AS day_of_month, month(date_day) AS month_of_year, strftime(date_day, '%B') AS month_name,
       quarter(date_day) AS quarter_of_year, year(date_day) AS year_number, dayofyear(date_day) AS day_of_year,
       weekofyear(date_day) AS week_of_year,
       dayofweek(date_day) IN (0, 6) AS is_weekend,
       dayofmonth(date_day) = 1 AS is_month_start,
       date_day = last_day(date_day) AS is_month_end,
       dayofmonth(date_day) = 1 AND month(date_day) IN (1, 4, 7, 10) AS is_quarter_start,
       date_day = last_day(date_day) AND month(date_day) IN (3, 6, 9, 12) AS is_quarter_end,
       month(date_day) = 1 AND dayofmonth(date_day) = 1 AS is_year_start,
       month(date_day) = 12 AND dayofmonth(date_day) = 31 AS is_year_end
FROM days
