WITH kept AS (
    SELECT
        event_timestamp, event_name, page_location, page_title, user_key, session_key,
        struct_pack(
            event_label, event_button_text, platform_channel, tab_status, findprod_age,
            findprod_gender, findprod_persInfo_yn, insu_cvrg_combine, insu_grt_amount, insu_period,
            insu_pay_period, insu_smoke_yn, insu_health_cust_dscnt, insu_maturity_amount,
            insu_discnt_apply, insu_prod_type
        ) AS details
    FROM $flat_events
    WHERE event_name NOT IN
        ('session_start', 'first_visit', 'user_engagement', 'scroll', 'click', 'file_download')
)
SELECT
    event_name || session_key || event_timestamp AS event_key,
    user_key,
    session_key,
    event_name,
    event_timestamp,
    split_part(event_name, '/', 1) AS event_name_1depth,
    row_number() OVER (
        PARTITION BY session_key
        ORDER BY
            event_timestamp NULLS FIRST, event_name, page_location NULLS FIRST,
            page_title NULLS FIRST, user_key NULLS FIRST, details.event_label NULLS FIRST,
            details.event_button_text NULLS FIRST, details.platform_channel NULLS FIRST,
            details.tab_status NULLS FIRST, details.findprod_age NULLS FIRST,
            details.findprod_gender NULLS FIRST, details.findprod_persInfo_yn NULLS FIRST,
            details.insu_cvrg_combine NULLS FIRST, details.insu_grt_amount NULLS FIRST,
            details.insu_period NULLS FIRST, details.insu_pay_period NULLS FIRST,
            details.insu_smoke_yn NULLS FIRST, details.insu_health_cust_dscnt NULLS FIRST,
            details.insu_maturity_amount NULLS FIRST, details.insu_discnt_apply NULLS FIRST,
            details.insu_prod_type NULLS FIRST
    ) AS event_order,
    page_title,
    page_location,
    details.*,
    DATE '2025-10-27' AS "current_date"
FROM kept
