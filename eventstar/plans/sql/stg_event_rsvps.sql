SELECT event_id, event_id_clean, CAST(r.user_id AS VARCHAR) AS user_id, r.response AS rsvp_response,
       make_timestamp((r."when" // 1000) * 1000000) AS rsvp_last_modified_at, r.guests AS rsvp_guests,
       md5(concat_ws('-', coalesce(event_id, '_dbt_utils_surrogate_key_null_'),
                     coalesce(CAST(r.user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS user_event_key,
       event_created_at
FROM (SELECT event_id, event_id_clean, event_created_at, unnest(rsvps) AS r FROM stg_events)
