SELECT
    client_id, event_timestamp, event_name, session_key,
    event_timestamp || session_key AS funnel_key
FROM $flat_events
