SELECT client_id, event_timestamp, event_name, operating_system, platform
FROM $flat_events
