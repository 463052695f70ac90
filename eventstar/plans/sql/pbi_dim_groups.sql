SELECT group_id,
       group_name,
       group_city,
       group_created_at,
       days_since_creation,
       total_members,
       early_adopter_count,
       active_memberships,
       group_size_category,
       group_age_category,
       CAST(group_sk AS VARCHAR) AS group_sk
FROM dim_groups
