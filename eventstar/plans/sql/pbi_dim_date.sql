SELECT date_id,
       date_day,
       day_of_week,
       day_of_week_name,
       day_of_month,
       month_of_year,
       month_name,
       quarter_of_year,
       year_number,
       day_of_year,
       week_of_year,
       is_weekend,
       is_month_start,
       is_month_end,
       is_quarter_start,
       is_quarter_end,
       is_year_start,
       is_year_end
FROM dim_date
