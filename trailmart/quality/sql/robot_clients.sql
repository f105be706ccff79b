WITH views AS (
    SELECT
        client_id,
        count(*) OVER (timeline RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute,
        (event_timestamp - lag(event_timestamp) OVER timeline) / 1e6 AS gap
    FROM (SELECT DISTINCT client_id, event_timestamp FROM $client_events WHERE is_view)
    WINDOW timeline AS (PARTITION BY client_id ORDER BY event_timestamp)
)
SELECT
    client_id,
    count(*) AS view_cnt,
    max(in_minute) AS peak_minute_views,
    median(gap) AS median_gap_seconds,
    max(in_minute) >= 30 AS is_robot
FROM views
GROUP BY client_id
