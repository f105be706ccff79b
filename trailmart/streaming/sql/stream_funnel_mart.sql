WITH tracked_events AS (FROM event_feed)
SELECT
    delivery_id, funnel_key, user_key, session_key, page_key, event_timestamp, insurance_name,
    funnel_step, funnel_step_detail, funnel_step_name, event_name, page_title,
    DATE '2025-11-03' AS "current_date"
FROM $application_events
