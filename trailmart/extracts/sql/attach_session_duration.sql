SELECT client_id, event_timestamp, event_name, session_key, session_seconds
FROM $flat_events
LEFT JOIN $session_duration USING (session_key)
