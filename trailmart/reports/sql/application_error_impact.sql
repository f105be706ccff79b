WITH attempts AS (
    SELECT
        *,
        max(event_timestamp) FILTER (is_signup)
            OVER (PARTITION BY client_id, session_id, insurance_name) AS signed
    FROM $application_events
    WHERE client_id IS NOT NULL AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
        AND insurance_name != ''
),
visits AS (
    SELECT
        funnel_step,
        funnel_step_detail,
        count(*) FILTER (ends_with(event_name, 'error')) > 0 AS failed,
        coalesce(max(signed) >= min(event_timestamp), false) AS completed
    FROM attempts
    GROUP BY client_id, session_id, insurance_name, funnel_step, funnel_step_detail
)
SELECT
    funnel_step,
    funnel_step_detail,
    count(*) AS attempt_cnt,
    count(*) FILTER (failed) AS error_attempt_cnt,
    avg(completed::INTEGER) FILTER (failed) AS rate_with_error,
    avg(completed::INTEGER) FILTER (NOT failed) AS rate_without_error,
    error_attempt_cnt * (rate_without_error - rate_with_error) AS signups_at_stake
FROM visits
GROUP BY funnel_step, funnel_step_detail
