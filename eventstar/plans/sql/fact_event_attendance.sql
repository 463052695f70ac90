WITH counts AS (
  SELECT event_sk, count(*) AS total_responses,
         count(CASE WHEN response = 'yes' THEN 1 END) AS attending_count,
         count(CASE WHEN response = 'no' THEN 1 END) AS not_attending_count,
         count(CASE WHEN response = 'waitlist' THEN 1 END) AS waitlist_count,
         coalesce(sum(guests), 0) AS total_guests, count(DISTINCT user_id) AS unique_respondents
  FROM int_event_rsvps GROUP BY event_sk),
joined AS (
  SELECT d.event_sk, d.event_start_date_id AS attendance_date_id, d.rsvp_limit,
         coalesce(c.total_responses, 0) AS total_responses, coalesce(c.attending_count, 0) AS attending_count,
         coalesce(c.not_attending_count, 0) AS not_attending_count, coalesce(c.waitlist_count, 0) AS waitlist_count,
         coalesce(c.total_guests, 0) AS total_guests, coalesce(c.unique_respondents, 0) AS unique_respondents
  FROM dim_events d LEFT JOIN counts c ON d.event_sk = c.event_sk)
SELECT event_sk, attendance_date_id, total_responses, attending_count, not_attending_count, waitlist_count,
       total_guests, unique_respondents, attending_count + total_guests AS total_expected_attendance,
       CASE WHEN rsvp_limit > 0 THEN
         CAST(round(CAST(CAST(((attending_count + total_guests)::DOUBLE / rsvp_limit::DOUBLE) * 100 AS VARCHAR)
                         AS DECIMAL(38, 17)), 1) AS DOUBLE) END AS percent_capacity_filled
FROM joined
