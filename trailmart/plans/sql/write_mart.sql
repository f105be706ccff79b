WITH covered AS (
    FROM tracked_events WHERE regexp_full_match(event_date, '[0-9]{8}') AND event_date < '20251027'
)
FROM (WITH tracked_events AS (FROM covered) FROM $session_mart)
