SELECT client_id, event_timestamp, event_name, split_part(event_name, '/', 1) AS event_name_1depth
FROM $flat_events
