SELECT
    client_id, event_timestamp, event_name, session_key,
    event_name || session_key || event_timestamp AS event_key
FROM $flat_events
