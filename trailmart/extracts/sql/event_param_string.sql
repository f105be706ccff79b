SELECT client_id, event_timestamp, event_name, page_title AS value
FROM $flat_events
