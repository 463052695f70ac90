SELECT user_id, city, country, hometown
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ingested_at DESC) AS rn FROM raw_users)
WHERE rn = 1
