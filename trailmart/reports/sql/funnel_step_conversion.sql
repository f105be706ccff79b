SELECT
    insurance_name, step, step_detail,
    count(*) AS view_cnt,
    count(DISTINCT session_key) AS session_cnt,
    session_cnt / lag(session_cnt) OVER steps AS rate_from_previous,
    session_cnt / first_value(session_cnt) OVER steps AS rate_from_first
FROM $step_views
GROUP BY insurance_name, step, step_detail
WINDOW steps AS (PARTITION BY insurance_name ORDER BY step, step_detail)
