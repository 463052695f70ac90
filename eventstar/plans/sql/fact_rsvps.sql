WITH kept AS (
  SELECT r.*, e.venue_sk, e.is_past, e.is_upcoming, e.is_cancelled,
         date_sub('minute', r.rsvp_last_modified_at, e.event_start_time) AS m,
         date_sub('day', r.rsvp_last_modified_at, e.event_start_time) AS whole_days
  FROM int_event_rsvps r JOIN int_events_with_venues e ON r.event_id = e.event_id
  WHERE r.user_sk IN (SELECT user_sk FROM dim_users))
SELECT rsvp_sk, user_sk, event_sk, venue_sk, event_id, user_id, group_id, event_name,
       rsvp_last_modified_at AS rsvp_time, CAST(rsvp_last_modified_at AS DATE) AS rsvp_date, response, guests,
       rsvp_version_number, is_attending, is_not_attending, is_waitlisted, event_status, event_start_time,
       CAST(event_start_time AS DATE) AS event_date, is_past, is_upcoming, is_cancelled,
       m AS minutes_from_rsvp_to_event,
       sign(m) * ((abs(m) + 3) // 6) / 10.0 AS hours_from_rsvp_to_event,
       sign(m) * ((abs(m) + 72) // 144) / 10.0 AS days_from_rsvp_to_event,
       coalesce(CAST(rsvp_last_modified_at AS DATE) = CAST(event_start_time AS DATE), false) AS is_same_day_rsvp,
       CASE WHEN whole_days <= 1 THEN 'Last Minute' WHEN whole_days <= 7 THEN 'Within Week' ELSE 'Early' END
         AS rsvp_timing_category,
       CASE WHEN is_attending THEN guests + 1 ELSE 0 END AS total_attendance
FROM kept
