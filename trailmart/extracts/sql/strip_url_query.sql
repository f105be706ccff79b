SELECT session_key, event_timestamp, page_path
FROM $page_mart
