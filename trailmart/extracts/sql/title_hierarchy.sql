SELECT session_key, event_timestamp, page_title, COLUMNS('page_title_.depth')
FROM $page_mart
