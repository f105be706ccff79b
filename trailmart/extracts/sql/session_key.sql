SELECT client_id, event_timestamp, event_name, session_key
FROM $flat_events
