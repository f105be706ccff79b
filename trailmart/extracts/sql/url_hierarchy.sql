SELECT session_key, event_timestamp, page_path, COLUMNS('page_loc_.depth')
FROM $page_mart
