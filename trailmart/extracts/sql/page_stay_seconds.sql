SELECT session_key, event_timestamp, page_order, page_stay_seconds
FROM $page_mart
