WITH viewed AS (
    SELECT client_id, insurance_name, count(*) OVER (PARTITION BY insurance_name) AS audience
    FROM $flat_events
    WHERE is_view AND on_detail AND insurance_name != '' AND client_id IS NOT NULL
    GROUP BY client_id, insurance_name
)
SELECT
    a.insurance_name AS product_a,
    b.insurance_name AS product_b,
    count(*) AS both_cnt,
    a.audience AS a_cnt,
    b.audience AS b_cnt,
    count(*) * (SELECT count(DISTINCT client_id) FROM viewed) / (a_cnt * b_cnt) AS lift
FROM viewed AS a
JOIN viewed AS b ON a.client_id = b.client_id AND a.insurance_name < b.insurance_name
GROUP BY product_a, product_b, a_cnt, b_cnt
