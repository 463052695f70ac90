SELECT activity_date,
       venue_id,
       venue_name,
       daily_events,
       daily_groups,
       cancelled_events,
       is_first_event_date,
       is_last_event_date,
       days_since_first_event,
       venue_active_days,
       CAST(venue_sk AS VARCHAR) AS venue_sk
FROM fact_venue_activity
