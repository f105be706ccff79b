SELECT session_key, event_timestamp, event_name, event_order
FROM $event_mart
