WITH details AS (
    SELECT *, count(*) FILTER (is_view) OVER (PARTITION BY insurance_name) AS detail_view_cnt
    FROM $flat_events
    WHERE on_detail AND insurance_name != ''
)
SELECT
    insurance_name, event_label, event_button_text,
    count(*) AS click_cnt,
    count(DISTINCT client_id) AS client_cnt,
    detail_view_cnt,
    count(*) / nullif(detail_view_cnt, 0) AS click_rate
FROM details
WHERE is_click
GROUP BY insurance_name, event_label, event_button_text, detail_view_cnt
