WITH views AS (
    SELECT *, page_order = max(page_order) OVER (PARTITION BY session_key) AS is_exit
    FROM $page_mart
    WHERE session_key IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT
    page_path,
    count(*) AS view_cnt,
    count(DISTINCT session_key) AS session_cnt,
    count(*) FILTER (is_landing_page = 'Y') AS entrance_cnt,
    count(*) FILTER (is_exit) AS exit_cnt,
    exit_cnt / view_cnt AS exit_rate,
    avg(page_stay_seconds) FILTER (NOT is_exit) AS avg_stay_seconds,
    median(page_stay_seconds) FILTER (NOT is_exit) AS median_stay_seconds
FROM views
GROUP BY page_path
