SELECT
    session_start_date,
    row_number() OVER (
        PARTITION BY session_start_date
        ORDER BY count(*) DESC, landing_page_path, second_page_path NULLS FIRST, last_page_path
    )::INTEGER AS journey_rank,
    landing_page_path,
    second_page_path,
    last_page_path,
    count(*) AS journey_cnt,
    sum(session_purchase_cnt)::BIGINT AS purchase_cnt
FROM $session_mart
WHERE session_key IS NOT NULL AND session_start_date IS NOT NULL AND landing_page_path IS NOT NULL
GROUP BY session_start_date, landing_page_path, second_page_path, last_page_path
QUALIFY journey_rank <= 10
