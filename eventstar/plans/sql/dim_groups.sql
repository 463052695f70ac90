WITH attrs AS (
  SELECT DISTINCT group_sk, group_id, group_name, group_city, group_created_at FROM int_user_memberships_with_groups),
metrics AS (
  SELECT group_id, count(DISTINCT user_id) AS total_members,
         count(CASE WHEN is_early_adopter THEN 1 END) AS early_adopter_count, count(*) AS active_memberships
  FROM int_user_memberships_with_groups WHERE group_id IS NOT NULL GROUP BY group_id),
aged AS (
  SELECT a.*, date_sub('day', a.group_created_at, TIMESTAMP '2024-07-01 00:00:00') AS days_since_creation,
         m.total_members, m.early_adopter_count, m.active_memberships
  FROM attrs a LEFT JOIN metrics m ON a.group_id = m.group_id)
SELECT group_sk, group_id, group_name, group_city, group_created_at, days_since_creation, total_members,
       early_adopter_count, active_memberships,
       CASE WHEN total_members > 100 THEN 'Large' WHEN total_members > 50 THEN 'Medium' ELSE 'Small' END
         AS group_size_category,
       CASE WHEN days_since_creation < 90 THEN 'New' WHEN days_since_creation < 365 THEN 'Established'
            ELSE 'Mature' END AS group_age_category
FROM aged
