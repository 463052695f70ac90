SELECT attendance_date_id,
       total_responses,
       attending_count,
       not_attending_count,
       waitlist_count,
       total_guests,
       unique_respondents,
       total_expected_attendance,
       percent_capacity_filled,
       CAST(event_sk AS VARCHAR) AS event_sk
FROM fact_event_attendance
