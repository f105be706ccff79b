SELECT
    event.session_key, event_order, event_name, event.event_timestamp, page_order, page_key,
    page_path, (event.event_timestamp - page.event_timestamp) / 1e6 AS seconds_since_view
FROM $event_mart AS event
LEFT JOIN $page_mart AS page
    ON page.session_key = event.session_key AND page.event_timestamp <= event.event_timestamp
WHERE event_name != 'page_view'
    AND event.session_key IS NOT NULL
    AND event.event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event.session_key, event_order ORDER BY page_order DESC) = 1
