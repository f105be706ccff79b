WITH spans AS (
    SELECT min(event_timestamp) AS opened, max(event_timestamp) AS closed
    FROM $session_events
    GROUP BY client_id, session_id
),
openings AS (
    SELECT opened, (SELECT count(*) FROM spans WHERE o.opened BETWEEN opened AND closed) AS open
    FROM spans AS o
)
SELECT
    date_trunc('hour', make_timestamp(opened)) AS hour_start,
    count(*) AS started_cnt,
    max(open) AS peak_open_cnt,
    first(opened ORDER BY open DESC, opened) AS peak_timestamp
FROM openings
GROUP BY hour_start
