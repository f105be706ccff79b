SELECT session_key, event_timestamp, session_views AS session_page_total
FROM $ordered_views
