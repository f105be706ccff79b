SELECT
    client_id,
    session_id,
    list(page_path ORDER BY event_timestamp, page_location) AS paths,
    count(*) AS path_cnt,
    count(DISTINCT page_path) AS distinct_path_cnt
FROM $session_events
WHERE is_view AND page_path IS NOT NULL
GROUP BY client_id, session_id
