SELECT session_key, metric, count(*) AS event_cnt, min(event_timestamp) AS first_timestamp
FROM $flat_events
JOIN metric_patterns
    ON (name_pattern IS NULL OR event_name LIKE name_pattern ESCAPE '\')
    AND (title_pattern IS NULL OR page_title LIKE title_pattern ESCAPE '\')
GROUP BY session_key, metric
