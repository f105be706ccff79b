WITH tracked_events AS (FROM event_feed)
SELECT
    time_bucket(INTERVAL 15 MINUTE, make_timestamp(event_timestamp)) - to_minutes(minutes)
        AS window_start,
    platform,
    count(*) AS event_cnt,
    count(*) FILTER (is_view) AS pageview_cnt,
    count(*) FILTER (is_quote) AS calc_cnt,
    count(*) FILTER (is_counsel) AS counsel_cnt,
    count(*) FILTER (is_signup) AS purchase_cnt,
    count(*) FILTER (epoch_us(received_at) - event_timestamp > 3600000000) AS late_cnt
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes FROM $flat_events)
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
