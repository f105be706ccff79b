WITH tracked_events AS (FROM event_feed)
SELECT
    delivery_id, client_id, session_id, event_timestamp, page_location,
    row_number() OVER visit AS page_order,
    coalesce((lead(event_timestamp) OVER visit - event_timestamp) / 1e6, if(page_order = 1, 0, -1))
        AS page_stay_seconds,
    if(page_stay_seconds = -1, 'Y', 'N') AS is_last_page
FROM $session_events
WHERE is_view
WINDOW visit AS (
    PARTITION BY client_id, session_id
    ORDER BY event_timestamp, page_location NULLS FIRST, delivery_id
)
