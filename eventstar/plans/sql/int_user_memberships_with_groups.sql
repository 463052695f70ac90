SELECT md5(concat_ws('-', coalesce(m.user_id, '_dbt_utils_surrogate_key_null_'),
                     coalesce(m.group_id, '_dbt_utils_surrogate_key_null_'))) AS membership_sk,
       md5(coalesce(m.user_id, '_dbt_utils_surrogate_key_null_')) AS user_sk,
       md5(coalesce(m.group_id, '_dbt_utils_surrogate_key_null_')) AS group_sk,
       u.user_id, u.city AS user_city, u.country AS user_country, u.hometown AS user_hometown,
       g.group_id, g.group_name, g.city AS group_city, g.created_at AS group_created_at, m.joined_at,
       1 AS membership_version_number,
       date_sub('day', g.created_at, m.joined_at) AS days_from_group_creation_to_join,
       coalesce(date_sub('day', g.created_at, m.joined_at) <= 30, false) AS is_early_adopter
FROM stg_memberships m
LEFT JOIN stg_users u ON m.user_id = u.user_id
LEFT JOIN stg_groups g ON m.group_id = g.group_id
