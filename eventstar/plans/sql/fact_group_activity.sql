WITH daily AS (
  SELECT group_id, CAST(joined_at AS DATE) AS activity_date, count(DISTINCT user_id) AS new_members,
         count(CASE WHEN is_early_adopter THEN 1 END) AS new_early_adopters
  FROM int_user_memberships_with_groups WHERE group_id IS NOT NULL
  GROUP BY group_id, CAST(joined_at AS DATE)),
bounds AS (
  SELECT group_id, min(joined_at) AS first_joined, max(joined_at) AS last_joined, any_value(group_created_at) AS created
  FROM int_user_memberships_with_groups WHERE group_id IS NOT NULL GROUP BY group_id)
SELECT g.group_sk, d.activity_date, d.group_id, g.group_name, d.new_members, d.new_early_adopters,
       coalesce(d.activity_date = CAST(b.first_joined AS DATE), false) AS is_first_member_date,
       coalesce(d.activity_date = CAST(b.last_joined AS DATE), false) AS is_latest_member_date,
       date_sub('day', b.created, CAST(d.activity_date AS TIMESTAMP)) AS days_since_creation
FROM daily d JOIN bounds b ON d.group_id = b.group_id JOIN dim_groups g ON d.group_id = g.group_id
WHERE d.new_members > 0 OR d.new_early_adopters > 0
