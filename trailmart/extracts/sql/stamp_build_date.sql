SELECT client_id, event_timestamp, event_name, DATE '2025-10-27' AS "current_date"
FROM $flat_events
