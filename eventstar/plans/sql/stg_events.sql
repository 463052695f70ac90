SELECT group_id, event_name,
       trim(regexp_replace(
         replace(replace(replace(replace(replace(
           regexp_replace(event_description, '<[^>]+>', ' ', 'g'),
           '&nbsp;', ' '), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
         '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS event_description_clean,
       event_created_at, event_start_time, event_duration_seconds, rsvp_limit, venue_id, event_status, rsvps,
       event_id, event_id AS event_id_clean, CAST(event_start_time AS DATE) AS event_partition_date
FROM (
  SELECT *, md5(concat_ws('-', coalesce(group_id, 'gid_null'), coalesce(event_name, 'ename_null'),
                 coalesce(strftime(event_start_time, '%Y-%m-%d %H:%M:%S'), 'etime_null'),
                 coalesce(event_description, 'edesc_null'), CAST(rn AS VARCHAR))) AS event_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY group_id, event_name, event_start_time, event_description
      ORDER BY event_created_at NULLS FIRST, ingested_at NULLS FIRST, event_duration_seconds NULLS FIRST,
               rsvp_limit NULLS FIRST, venue_id NULLS FIRST, event_status NULLS FIRST, rsvps NULLS FIRST) AS rn
    FROM raw_events))
