WITH dated AS (
    SELECT *, row_number() OVER (PARTITION BY session_start_date, session_key) AS login_row
    FROM $session_mart
    WHERE session_key IS NOT NULL AND session_start_date IS NOT NULL
)
SELECT
    session_start_date,
    count(DISTINCT session_key) AS session_cnt,
    count(DISTINCT client_id) AS client_cnt,
    count(DISTINCT session_key) FILTER (is_login_yn = 'Y') AS login_session_cnt,
    count(DISTINCT session_key) FILTER (is_engaged_session = 'Y') AS engaged_session_cnt,
    sum(session_pageview_cnt)::BIGINT AS pageview_cnt,
    sum(session_calc_cnt)::BIGINT AS calc_cnt,
    sum(session_counsel_cnt)::BIGINT AS counsel_cnt,
    sum(session_purchase_cnt)::BIGINT AS purchase_cnt,
    avg(session_session_time) FILTER (login_row = 1) AS avg_session_seconds
FROM dated
GROUP BY session_start_date
