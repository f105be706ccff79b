SELECT
    page_title,
    page_path,
    string_split(page_title, '>') AS title_segments,
    clean_path,
    folders AS url_segments,
    count(*) AS view_cnt,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp
FROM $ordered_views
GROUP BY ALL
