WITH merged AS (FROM $merged_events),
touched AS (
    SELECT DISTINCT user_key AS key, DATE '2025-11-03' AS refreshed
    FROM $unseen_flat_events
)
SELECT mart.* REPLACE (coalesce(refreshed, mart."current_date") AS "current_date")
FROM (WITH tracked_events AS (FROM merged) FROM $user_mart) AS mart
LEFT JOIN touched ON key IS NOT DISTINCT FROM user_key
