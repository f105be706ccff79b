-- The page views of numbered application steps.
SELECT
    session_key,
    insurance_name,
    event_timestamp,
    try_cast(funnel_step AS INTEGER) AS step,
    try_cast(funnel_step_detail AS INTEGER) AS step_detail
FROM $application_events
WHERE is_view AND session_key IS NOT NULL AND event_timestamp IS NOT NULL
    AND insurance_name IS NOT NULL AND step != 0
    AND length(funnel_step) <= 9 AND length(funnel_step_detail) <= 9
