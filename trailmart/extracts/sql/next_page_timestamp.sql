SELECT session_key, event_timestamp, page_order, next_timestamp
FROM $ordered_views
