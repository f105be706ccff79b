SELECT
    session_key,
    count(*) AS event_cnt,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp,
    (last_timestamp - first_timestamp) / 1e6 AS session_seconds
FROM $flat_events
GROUP BY session_key
