WITH newest AS (
  SELECT 'events' AS source, (SELECT make_timestamp((max(created) // 1000) * 1000000) FROM events_raw) AS newest,
         7 AS warn_after_days
  UNION ALL SELECT 'groups', (SELECT timezone('UTC', max(ingested_at)) FROM groups_raw), 30
  UNION ALL SELECT 'users', (SELECT timezone('UTC', max(ingested_at)) FROM users_raw), 30
  UNION ALL SELECT 'venues', (SELECT timezone('UTC', max(ingested_at)) FROM venues_raw), 30)
SELECT source, newest, date_sub('second', newest, TIMESTAMP '2024-07-01 00:00:00') AS age_seconds,
       CAST(warn_after_days AS INTEGER) AS warn_after_days,
       CASE WHEN newest IS NULL OR date_sub('second', newest, TIMESTAMP '2024-07-01 00:00:00') > warn_after_days * 86400
            THEN 'warn' ELSE 'pass' END AS status
FROM newest
