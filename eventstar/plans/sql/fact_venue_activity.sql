WITH daily AS (
  SELECT venue_id, CAST(event_start_time AS DATE) AS activity_date, count(DISTINCT event_sk) AS daily_events,
         count(DISTINCT group_id) AS daily_groups, count(CASE WHEN is_cancelled THEN 1 END) AS cancelled_events
  FROM int_events_with_venues WHERE venue_id IS NOT NULL AND event_start_time IS NOT NULL
  GROUP BY venue_id, CAST(event_start_time AS DATE)),
bounds AS (
  SELECT venue_id, min(activity_date) AS first_date, max(activity_date) AS last_date FROM daily GROUP BY venue_id)
SELECT v.venue_sk, d.activity_date, d.venue_id, v.venue_name, d.daily_events, d.daily_groups, d.cancelled_events,
       d.activity_date = b.first_date AS is_first_event_date, d.activity_date = b.last_date AS is_last_event_date,
       date_diff('day', b.first_date, d.activity_date) AS days_since_first_event,
       date_diff('day', b.first_date, b.last_date) AS venue_active_days
FROM daily d JOIN bounds b ON d.venue_id = b.venue_id JOIN dim_venues v ON d.venue_id = v.venue_id
