SELECT user_id,
       user_city,
       user_country,
       user_hometown,
       total_groups_joined,
       first_joined_at,
       last_joined_at,
       early_adopter_count,
       is_any_early_adopter,
       is_frequent_early_adopter,
       CAST(user_sk AS VARCHAR) AS user_sk
FROM dim_users
