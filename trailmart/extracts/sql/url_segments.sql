SELECT session_key, event_timestamp, page_path, clean_path, folders AS url_segments
FROM $ordered_views
