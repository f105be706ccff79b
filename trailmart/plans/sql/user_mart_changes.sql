WITH merged AS (FROM $merged_events)
SELECT
    later.client_id,
    later.user_id,
    later.mid,
    if(earlier.user_event_cnt IS NULL, 'insert', 'update') AS change_type,
    later.user_event_cnt - coalesce(earlier.user_event_cnt, 0) AS event_delta,
    later.user_session_cnt - coalesce(earlier.user_session_cnt, 0) AS session_delta,
    later.user_purchase_cnt - coalesce(earlier.user_purchase_cnt, 0) AS purchase_delta,
    round(later.user_total_session_time - coalesce(earlier.user_total_session_time, 0), 6)
        AS seconds_delta
FROM (WITH tracked_events AS (FROM merged) FROM $user_mart) AS later
LEFT JOIN $user_mart AS earlier
    ON later.client_id IS NOT DISTINCT FROM earlier.client_id
    AND later.user_id IS NOT DISTINCT FROM earlier.user_id
    AND later.mid IS NOT DISTINCT FROM earlier.mid
WHERE event_delta != 0 OR session_delta != 0 OR purchase_delta != 0 OR seconds_delta != 0
