SELECT session_key, event_timestamp, event_name
FROM $event_mart
