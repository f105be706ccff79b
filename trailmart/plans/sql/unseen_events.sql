-- One copy of each delivered event that the export lacks.
SELECT * EXCLUDE (delivery_id, received_at) FROM event_feed
EXCEPT
SELECT * FROM tracked_events
