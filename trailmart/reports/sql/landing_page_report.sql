WITH sessions AS (
    SELECT
        max(page_path) FILTER (is_landing_page = 'Y') AS page_path,
        count(*) AS views,
        bool_or(contains(page_title, '가입완료')) AS signed_up
    FROM $page_mart
    WHERE session_key IS NOT NULL
    GROUP BY session_key
)
SELECT
    page_path,
    count(*) AS session_cnt,
    count(*) FILTER (views = 1) AS bounce_cnt,
    count(*) FILTER (signed_up) AS signup_session_cnt,
    bounce_cnt / session_cnt AS bounce_rate,
    avg(views) AS avg_pageviews
FROM sessions
GROUP BY page_path
