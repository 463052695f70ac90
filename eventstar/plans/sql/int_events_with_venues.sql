SELECT e.event_id AS event_sk, md5(coalesce(v.venue_id, '_dbt_utils_surrogate_key_null_')) AS venue_sk,
       e.event_id, e.group_id, e.event_name, e.event_description_clean AS event_description, e.event_created_at,
       e.event_start_time, e.event_duration_seconds, e.rsvp_limit, e.event_status, 1 AS event_version_number,
       coalesce(e.event_status = 'suggested', false) AS is_suggested,
       coalesce(e.event_status = 'proposed', false) AS is_proposed,
       coalesce(e.event_status = 'cancelled', false) AS is_cancelled,
       coalesce(e.event_status = 'past', false) AS is_past,
       coalesce(e.event_status = 'upcoming', false) AS is_upcoming,
       v.venue_id, v.venue_name, v.city AS venue_city, v.country AS venue_country, v.lat AS venue_lat,
       v.lon AS venue_lon
FROM stg_events e LEFT JOIN stg_venues v ON e.venue_id = v.venue_id
