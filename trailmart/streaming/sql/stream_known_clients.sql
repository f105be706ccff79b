WITH history AS (SELECT client_id, bool_or(is_signup) AS is_customer FROM $flat_events GROUP BY ALL)
SELECT
    make_timestamp(epoch_us(received_at))::DATE AS received_date,
    CASE
        WHEN feed.client_id IS NULL THEN 'anonymous'
        WHEN is_customer THEN 'customer'
        WHEN NOT is_customer THEN 'returning'
        ELSE 'new'
    END AS visitor_type,
    count(*) AS event_cnt,
    count(DISTINCT feed.client_id) AS client_cnt,
    count(*) FILTER (is_signup) AS purchase_cnt
FROM (WITH tracked_events AS (FROM event_feed) FROM $flat_events) AS feed
LEFT JOIN history USING (client_id)
GROUP BY ALL
