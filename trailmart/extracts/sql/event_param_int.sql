SELECT client_id, event_timestamp, event_name, session_id AS value
FROM $flat_events
