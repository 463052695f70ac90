SELECT user_id,
       group_id,
       joined_at,
       joined_date,
       membership_version_number,
       days_from_group_creation_to_join,
       is_early_adopter,
       group_name,
       group_city,
       group_created_at,
       user_city,
       user_country,
       user_hometown,
       membership_age_days,
       membership_age_months,
       is_active,
       CAST(membership_sk AS VARCHAR) AS membership_sk,
       CAST(user_sk AS VARCHAR) AS user_sk,
       CAST(group_sk AS VARCHAR) AS group_sk
FROM fact_group_memberships
