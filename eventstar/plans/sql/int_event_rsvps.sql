WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, user_id
                                 ORDER BY rsvp_last_modified_at DESC NULLS LAST, event_id_clean NULLS FIRST,
                                          rsvp_response NULLS FIRST, rsvp_guests NULLS FIRST,
                                          user_event_key NULLS FIRST, event_created_at NULLS FIRST) AS rn
    FROM stg_event_rsvps)
  WHERE rn = 1)
SELECT md5(concat_ws('-', coalesce(r.user_id, '_dbt_utils_surrogate_key_null_'),
                     coalesce(r.event_id, '_dbt_utils_surrogate_key_null_'))) AS rsvp_sk,
       md5(coalesce(r.user_id, '_dbt_utils_surrogate_key_null_')) AS user_sk,
       e.event_sk, r.event_id, r.event_id_clean, e.group_id, e.event_name, e.event_status, e.event_start_time,
       e.venue_id, r.user_id, u.city AS user_city, u.country AS user_country, r.rsvp_last_modified_at,
       r.rsvp_response AS response, r.rsvp_guests AS guests, 1 AS rsvp_version_number,
       coalesce(r.rsvp_response = 'yes', false) AS is_attending,
       coalesce(r.rsvp_response = 'no', false) AS is_not_attending,
       coalesce(r.rsvp_response = 'waitlist', false) AS is_waitlisted
FROM latest r
JOIN int_events_with_venues e ON r.event_id = e.event_id
LEFT JOIN stg_users u ON r.user_id = u.user_id
