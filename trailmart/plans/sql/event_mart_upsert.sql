WITH merged AS (FROM $merged_events),
touched AS (
    SELECT DISTINCT session_key AS key, DATE '2025-11-03' AS refreshed
    FROM $unseen_flat_events
    WHERE event_name NOT IN
        ('session_start', 'first_visit', 'user_engagement', 'scroll', 'click', 'file_download')
)
SELECT mart.* REPLACE (coalesce(refreshed, mart."current_date") AS "current_date")
FROM (WITH tracked_events AS (FROM merged) FROM $event_mart) AS mart
LEFT JOIN touched ON key IS NOT DISTINCT FROM session_key
