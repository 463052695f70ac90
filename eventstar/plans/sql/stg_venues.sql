SELECT venue_id, venue_name, city, country, lat, lon
FROM (SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY ingested_at DESC) AS rn FROM raw_venues)
WHERE rn = 1
