WITH timeline AS (
    SELECT
        *,
        min(event_timestamp) FILTER (is_signup) OVER (PARTITION BY client_id, insurance_name)
            AS signup_timestamp
    FROM $client_events
    WHERE insurance_name != ''
)
SELECT
    client_id, insurance_name, signup_timestamp,
    min(event_timestamp) AS first_seen_timestamp,
    (signup_timestamp - first_seen_timestamp) / 1e6 AS seconds_to_signup,
    count(DISTINCT session_id) AS session_cnt,
    count(*) FILTER (is_quote) AS calc_cnt
FROM timeline
WHERE event_timestamp <= signup_timestamp
GROUP BY client_id, insurance_name, signup_timestamp
