-- The events that can be placed on a client's timeline.
SELECT * FROM $flat_events WHERE client_id IS NOT NULL AND event_timestamp IS NOT NULL
