SELECT
    client_id,
    insurance_name,
    event_timestamp AS last_timestamp,
    funnel_step,
    funnel_step_detail,
    funnel_step_name,
    (max((event_timestamp, user_id)) FILTER (is_login) OVER attempt)[2] AS user_id,
    count(DISTINCT session_id) OVER attempt AS session_cnt
FROM $application_events
WHERE is_view AND client_id IS NOT NULL AND event_timestamp IS NOT NULL AND insurance_name != ''
WINDOW attempt AS (PARTITION BY client_id, insurance_name)
QUALIFY row_number() OVER (attempt ORDER BY event_timestamp DESC, page_title DESC) = 1
    AND NOT bool_or(is_signup) OVER (PARTITION BY client_id, insurance_name, event_timestamp)
    AND event_timestamp < epoch_us(TIMESTAMP '2025-10-26')
