WITH refs AS (
  SELECT 'group' AS reference_kind, group_id AS ref, group_id IN (SELECT group_id FROM groups_raw) AS known
  FROM events_raw WHERE group_id IS NOT NULL
  UNION ALL
  SELECT 'venue', venue_id, venue_id IN (SELECT venue_id FROM venues_raw) FROM events_raw WHERE venue_id IS NOT NULL
  UNION ALL
  SELECT 'user', r.user_id, r.user_id IN (SELECT user_id FROM users_raw)
  FROM (SELECT unnest(rsvps) AS r FROM events_raw) WHERE r.user_id IS NOT NULL)
SELECT reference_kind, count(CASE WHEN NOT known THEN 1 END) AS orphan_rows,
       count(DISTINCT CASE WHEN NOT known THEN ref END) AS orphan_ids, count(*) AS total_rows
FROM refs
GROUP BY reference_kind
