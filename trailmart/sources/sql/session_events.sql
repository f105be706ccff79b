-- The events that belong to a real session.
SELECT * FROM $client_events WHERE session_id IS NOT NULL
