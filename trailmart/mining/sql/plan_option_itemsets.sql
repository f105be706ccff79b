WITH quotes AS (
    SELECT
        'insu_cvrg_combine=' || insu_cvrg_combine AS a,
        'insu_grt_amount=' || insu_grt_amount AS b,
        'insu_period=' || insu_period AS c,
        'insu_pay_period=' || insu_pay_period AS d,
        'insu_smoke_yn=' || insu_smoke_yn AS e,
        'insu_health_cust_dscnt=' || insu_health_cust_dscnt AS f,
        'insu_maturity_amount=' || insu_maturity_amount AS g,
        'insu_discnt_apply=' || insu_discnt_apply AS h,
        'insu_prod_type=' || insu_prod_type AS i
    FROM $flat_events
    WHERE is_quote
),
subsets AS (
    SELECT
        list_sort(list_distinct([a, b, c, d, e, f, g, h, i])) AS option_set,
        9 - bit_count(grouping(a, b, c, d, e, f, g, h, i)) AS options,
        count(*) AS quote_cnt
    FROM quotes
    GROUP BY CUBE (a, b, c, d, e, f, g, h, i)
)
SELECT option_set, quote_cnt, quote_cnt / (SELECT count(*) FROM quotes) AS support
FROM subsets
WHERE options > 0 AND len(option_set) = options
    AND quote_cnt >= greatest(2, 0.02 * (SELECT count(*) FROM quotes))
