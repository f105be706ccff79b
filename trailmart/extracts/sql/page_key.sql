SELECT
    client_id, event_timestamp, event_name, session_key, page_title,
    page_title || session_key || event_timestamp AS page_key
FROM $flat_events
