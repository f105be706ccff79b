SELECT session_key, event_timestamp, page_order, page_location
FROM $page_mart
