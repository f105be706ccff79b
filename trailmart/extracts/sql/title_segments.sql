SELECT session_key, event_timestamp, string_split(page_title, '>') AS title_segments
FROM $page_mart
