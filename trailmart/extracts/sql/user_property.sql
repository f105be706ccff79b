SELECT client_id, event_timestamp, event_name, mid AS value
FROM $flat_events
