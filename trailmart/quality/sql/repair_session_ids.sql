WITH timeline AS (FROM $client_events),
lacking AS (
    SELECT
        client_id, event_timestamp, event_name,
        (
            SELECT first(a.session_id ORDER BY a.event_timestamp DESC, a.session_id DESC)
            FROM timeline AS a
            WHERE a.client_id = e.client_id AND a.session_id IS NOT NULL
                AND a.event_timestamp BETWEEN e.event_timestamp - 1800000000 AND e.event_timestamp
        ) AS session_id
    FROM timeline AS e
    WHERE e.session_id IS NULL
),
remaining AS (
    SELECT
        *,
        event_timestamp
            - lag(event_timestamp) OVER (PARTITION BY client_id ORDER BY event_timestamp) AS pause
    FROM lacking
    WHERE session_id IS NULL
)
SELECT *, 'inherited' AS method FROM lacking WHERE session_id IS NOT NULL
UNION ALL
SELECT
    client_id, event_timestamp, event_name,
    max(if(pause <= 1800000000, NULL, floor(event_timestamp * 0.000001)::BIGINT))
        OVER (PARTITION BY client_id ORDER BY event_timestamp),
    'gap'
FROM remaining
