-- The unseen events with their lookups and keys.
WITH unseen AS (FROM $unseen_events)
FROM (WITH tracked_events AS (FROM unseen) FROM $flat_events)
