SELECT session_key, event_timestamp, page_order, is_last_page
FROM $page_mart
