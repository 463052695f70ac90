SELECT event_sk, event_id, group_id, venue_id, event_name, event_description, event_created_at, event_start_time,
       event_duration_seconds, rsvp_limit, event_status, event_version_number, is_suggested, is_proposed,
       is_cancelled, is_past, is_upcoming, CAST(event_start_time AS DATE) AS event_start_date_id,
       CAST(event_created_at AS DATE) AS event_created_date_id
FROM int_events_with_venues
