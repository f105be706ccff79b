WITH applications AS (FROM $application_events)
SELECT
    shard_day,
    (SELECT count(*) FROM tracked_events WHERE event_date = shard_day) AS event_cnt,
    count(event_date) AS funnel_rows,
    count(DISTINCT session_key) AS session_cnt,
    count(*) FILTER (funnel_step = '0') AS unparsed_rows
FROM (
    SELECT strftime(day, '%Y%m%d') AS shard_day
    FROM generate_series(DATE '2025-09-01', DATE '2025-10-26', INTERVAL 1 DAY) AS days (day)
)
LEFT JOIN applications ON event_date = shard_day
GROUP BY shard_day
