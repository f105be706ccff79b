WITH tracked_events AS (FROM event_feed),
steps AS (
    SELECT
        *,
        event_timestamp - lag(event_timestamp) OVER (
            PARTITION BY client_id, insurance_name ORDER BY event_timestamp
        ) AS pause
    FROM $client_events
    WHERE on_application AND insurance_name != ''
),
attempts AS (
    SELECT
        *,
        count(*) FILTER (pause > 1800000000) OVER (
            PARTITION BY client_id, insurance_name ORDER BY event_timestamp
        ) AS attempt
    FROM steps
)
SELECT
    client_id,
    insurance_name,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp,
    count(*) AS event_cnt,
    last(page_title ORDER BY event_timestamp, page_title) AS last_title
FROM attempts
GROUP BY client_id, insurance_name, attempt
HAVING NOT bool_or(is_signup)
