SELECT venue_sk, venue_id, venue_name, venue_city, venue_country, venue_lat, venue_lon,
       count(DISTINCT event_sk) AS total_events, count(DISTINCT group_id) AS total_groups_hosted,
       CASE WHEN count(DISTINCT event_sk) > 10 THEN 'High' WHEN count(DISTINCT event_sk) > 5 THEN 'Medium'
            ELSE 'Low' END AS venue_popularity,
       count(DISTINCT group_id) > 3 AS is_multi_group_venue
FROM int_events_with_venues
WHERE venue_id IS NOT NULL
GROUP BY venue_sk, venue_id, venue_name, venue_city, venue_country, venue_lat, venue_lon
