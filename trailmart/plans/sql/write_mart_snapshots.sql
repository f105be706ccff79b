SELECT
    build_date,
    count(DISTINCT (session_key, client_id, user_id)) AS row_cnt,
    count(DISTINCT session_key) AS session_cnt,
    count(*) AS event_cnt,
    count(*) FILTER (is_view) AS pageview_cnt,
    count(*) FILTER (is_signup) AS purchase_cnt
FROM $flat_events
JOIN (VALUES (DATE '2025-10-26'), (DATE '2025-10-27')) AS builds (build_date)
    ON event_date < strftime(build_date, '%Y%m%d')
WHERE regexp_full_match(event_date, '[0-9]{8}')
GROUP BY build_date
