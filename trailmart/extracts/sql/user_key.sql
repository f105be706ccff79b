SELECT client_id, event_timestamp, event_name, user_key
FROM $flat_events
