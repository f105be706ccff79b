-- The export together with the delivered events that it lacks.
FROM tracked_events UNION ALL FROM $unseen_events
