SELECT session_key, event_timestamp, page_order, is_landing_page
FROM $page_mart
