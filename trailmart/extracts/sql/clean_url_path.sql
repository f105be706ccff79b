SELECT session_key, event_timestamp, page_path, clean_path
FROM $ordered_views
