SELECT user_sk, user_id, user_city, user_country, user_hometown,
       count(DISTINCT group_id) AS total_groups_joined, min(joined_at) AS first_joined_at,
       max(joined_at) AS last_joined_at, count(CASE WHEN is_early_adopter THEN 1 END) AS early_adopter_count,
       count(CASE WHEN is_early_adopter THEN 1 END) > 0 AS is_any_early_adopter,
       count(CASE WHEN is_early_adopter THEN 1 END) > 2 AS is_frequent_early_adopter
FROM int_user_memberships_with_groups
GROUP BY user_sk, user_id, user_city, user_country, user_hometown
