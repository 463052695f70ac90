SELECT membership_sk, user_sk, group_sk, user_id, group_id, joined_at, CAST(joined_at AS DATE) AS joined_date,
       membership_version_number, days_from_group_creation_to_join, is_early_adopter, group_name, group_city,
       group_created_at, user_city, user_country, user_hometown,
       date_sub('day', joined_at, TIMESTAMP '2024-07-01 00:00:00') AS membership_age_days,
       -- whole calendar months: an end whose time of day precedes the start's counts from the
       -- day before, then a month is complete only once the day of month is reached
       CASE WHEN joined_at IS NOT NULL THEN CAST(trunc((
         (year(end_day) * 12 + month(end_day)) * 32 + day(end_day)
         - ((year(joined_at) * 12 + month(joined_at)) * 32 + day(joined_at))) / 32) AS BIGINT) END
         AS membership_age_months,
       membership_version_number = 1 AS is_active
FROM (
  SELECT *, CASE WHEN DATE '2024-07-01' > CAST(joined_at AS DATE) AND TIME '00:00:00' < CAST(joined_at AS TIME)
                   THEN DATE '2024-07-01' - INTERVAL 1 DAY
                 WHEN DATE '2024-07-01' < CAST(joined_at AS DATE) AND TIME '00:00:00' > CAST(joined_at AS TIME)
                   THEN DATE '2024-07-01' + INTERVAL 1 DAY
                 ELSE DATE '2024-07-01' END AS end_day
  FROM int_user_memberships_with_groups)
WHERE user_sk IN (SELECT user_sk FROM dim_users) AND group_sk IN (SELECT group_sk FROM dim_groups)
