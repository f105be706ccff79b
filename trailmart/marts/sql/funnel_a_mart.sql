SELECT
    funnel_key, user_key, session_key, page_key, event_timestamp, insurance_name, funnel_step,
    funnel_step_detail, funnel_step_name, event_name, page_title,
    DATE '2025-10-27' AS "current_date"
FROM $application_events
