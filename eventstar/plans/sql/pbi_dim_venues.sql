SELECT venue_id,
       venue_name,
       venue_city,
       venue_country,
       venue_lat,
       venue_lon,
       total_events,
       total_groups_hosted,
       venue_popularity,
       is_multi_group_venue,
       CAST(venue_sk AS VARCHAR) AS venue_sk
FROM dim_venues
