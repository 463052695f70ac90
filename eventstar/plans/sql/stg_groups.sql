SELECT group_id, group_name, city, lat, lon, created_at, group_description, group_link
FROM (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY ingested_at DESC) AS rn FROM raw_groups)
WHERE rn = 1
