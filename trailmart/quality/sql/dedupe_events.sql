SELECT
    user_pseudo_id, session_id, event_timestamp, event_name, page_location, event_label,
    count(*) AS copy_cnt
FROM $flat_events
GROUP BY ALL
