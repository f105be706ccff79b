SELECT session_key, event_timestamp, page_title, page_location
FROM $page_mart
