SELECT user_id, group_id, max(joined_at) AS joined_at,
       md5(concat_ws('-', coalesce(user_id, '_dbt_utils_surrogate_key_null_'),
                     coalesce(group_id, '_dbt_utils_surrogate_key_null_'))) AS membership_key
FROM (SELECT user_id, CAST(m.group_id AS VARCHAR) AS group_id,
             make_timestamp((m.joined // 1000) * 1000000) AS joined_at
      FROM (SELECT user_id, unnest(memberships) AS m FROM raw_users))
GROUP BY user_id, group_id
