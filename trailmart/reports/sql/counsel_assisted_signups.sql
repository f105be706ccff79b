WITH timeline AS (FROM $client_events),
requests AS (
    SELECT request.utc_date, min(signup.event_timestamp) - request.event_timestamp AS delay
    FROM timeline AS request
    LEFT JOIN timeline AS signup
        ON signup.is_signup
        AND signup.client_id = request.client_id
        AND signup.event_timestamp - request.event_timestamp BETWEEN 1 AND 7 * 86400000000
    WHERE request.is_counsel
    GROUP BY request.client_id, request.event_timestamp, request.utc_date
)
SELECT
    utc_date AS request_date,
    count(*) AS request_cnt,
    count(delay) AS converted_cnt,
    count(delay) / count(*) AS conversion_rate,
    avg(delay) / 3600e6 AS avg_hours_to_signup
FROM requests
GROUP BY utc_date
