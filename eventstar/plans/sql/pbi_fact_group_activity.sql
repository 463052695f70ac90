SELECT activity_date,
       group_id,
       group_name,
       new_members,
       new_early_adopters,
       is_first_member_date,
       is_latest_member_date,
       days_since_creation,
       CAST(group_sk AS VARCHAR) AS group_sk
FROM fact_group_activity
