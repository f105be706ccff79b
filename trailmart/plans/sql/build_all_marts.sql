WITH keys AS (
    SELECT 'event_mart' AS mart, event_key AS key FROM $event_mart
    UNION ALL SELECT 'page_mart', page_key FROM $page_mart
    UNION ALL SELECT 'session_mart', session_key FROM $session_mart
    UNION ALL SELECT 'user_mart', user_key FROM $user_mart
    UNION ALL SELECT 'funnel_a_mart', funnel_key FROM $funnel_a_mart
    UNION ALL SELECT 'funnel_b_mart', funnel_key FROM $funnel_b_mart
)
SELECT
    mart,
    count(sharing) AS row_cnt,
    count(DISTINCT key) AS distinct_key_cnt,
    count(sharing) - count(key) AS null_key_rows,
    count(key) FILTER (sharing > 1) AS shared_key_rows
FROM unnest(
    ['event_mart', 'page_mart', 'session_mart', 'user_mart', 'funnel_a_mart', 'funnel_b_mart']
) AS marts (mart)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY mart, key) AS sharing FROM keys) USING (mart)
GROUP BY mart
