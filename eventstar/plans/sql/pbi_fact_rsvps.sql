SELECT venue_sk,
       event_id,
       user_id,
       group_id,
       event_name,
       rsvp_time,
       rsvp_date,
       response,
       guests,
       rsvp_version_number,
       is_attending,
       is_not_attending,
       is_waitlisted,
       event_status,
       event_start_time,
       event_date,
       is_past,
       is_upcoming,
       is_cancelled,
       minutes_from_rsvp_to_event,
       hours_from_rsvp_to_event,
       days_from_rsvp_to_event,
       is_same_day_rsvp,
       rsvp_timing_category,
       total_attendance,
       CAST(rsvp_sk AS VARCHAR) AS rsvp_sk,
       CAST(user_sk AS VARCHAR) AS user_sk,
       CAST(event_sk AS VARCHAR) AS event_sk
FROM fact_rsvps
