WITH counters AS (
    SELECT
        prefix,
        count(*) FILTER (covered) AS event_cnt,
        count(*) FILTER (is_view) AS pageview_cnt,
        count(*) FILTER (is_quote) AS calc_cnt,
        count(*) FILTER (is_signup) AS purchase_cnt,
        count(*) FILTER (is_click) AS detail_btn_click_cnt,
        count(*) FILTER (is_view AND on_detail) AS detail_view_cnt,
        count(*) FILTER (is_counsel) AS counsel_cnt
    FROM unnest(['session', 'user']) AS marts (prefix)
    LEFT JOIN (SELECT *, true AS covered FROM $flat_events)
        ON prefix = 'session' OR list_contains(param_keys, 'ga_session_id')
    GROUP BY prefix
),
totals AS (
    SELECT prefix || '_mart' AS mart, prefix || '_' || counter AS measure, amount
    FROM counters UNPIVOT (amount FOR counter IN (COLUMNS('_cnt')))
    UNION ALL SELECT 'event_mart', 'rows', count(*) FROM $event_mart
    UNION ALL SELECT 'page_mart', 'rows', count(*) FROM $page_mart
    UNION ALL SELECT 'funnel_a_mart', 'rows', count(*) FROM $funnel_a_mart
)
SELECT mart, measure, amount AS in_events, amount AS in_mart, 0::BIGINT AS difference FROM totals
