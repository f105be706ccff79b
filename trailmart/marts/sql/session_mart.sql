WITH spanned AS (
    SELECT *, max(event_timestamp) OVER visit - min(event_timestamp) OVER visit AS micros
    FROM $flat_events
    WINDOW visit AS (PARTITION BY session_key)
),
grouped AS (
    SELECT
        session_key, user_key, client_id, user_id, is_login, micros,
        min(session_id) AS start_second,
        any_value(platform ORDER BY event_timestamp NULLS FIRST, platform) AS platform,
        any_value(operating_system ORDER BY event_timestamp NULLS FIRST, operating_system) AS os,
        any_value(source ORDER BY event_timestamp NULLS FIRST, source) AS source,
        any_value(medium ORDER BY event_timestamp NULLS FIRST, medium) AS medium,
        any_value(campaign_name ORDER BY event_timestamp NULLS FIRST, campaign_name) AS campaign,
        any_value(term ORDER BY event_timestamp NULLS FIRST, term) AS term,
        any_value(content ORDER BY event_timestamp NULLS FIRST, content) AS content,
        any_value(session_number ORDER BY event_timestamp NULLS FIRST, session_number) AS number,
        list(page_path ORDER BY event_timestamp NULLS FIRST, page_location)
            FILTER (is_view AND page_path IS NOT NULL) AS paths,
        count(*) AS events,
        count(*) FILTER (is_view) AS views,
        count(*) FILTER (is_quote) AS quotes,
        count(*) FILTER (is_signup) AS signups,
        count(*) FILTER (is_click) AS clicks,
        count(*) FILTER (is_view AND on_detail) AS detail_views,
        count(*) FILTER (is_counsel) AS requests,
        max(session_engaged) AS engaged
    FROM (SELECT *, last_click.* FROM spanned)
    GROUP BY ALL
),
started AS (
    SELECT
        *,
        make_timestamp(
            1000000 * if(start_second BETWEEN -62135596800 AND 253402300799, start_second, NULL)
        ) AS start
    FROM grouped
)
SELECT
    session_key, user_key, client_id, user_id,
    start::DATE AS session_start_date,
    strftime(start, '%H:%M:%S') AS session_start_time,
    platform AS platform_channel,
    os AS operating_system,
    source AS traffic_source,
    medium AS traffic_medium,
    campaign AS traffic_campaign,
    term AS traffic_term,
    content AS traffic_content,
    paths[1] AS landing_page_path,
    paths[2] AS second_page_path,
    paths[-1] AS last_page_path,
    number AS session_number,
    events AS session_event_cnt,
    views AS session_pageview_cnt,
    if(session_key IS NULL, NULL, micros / 1e6) AS session_session_time,
    quotes AS session_calc_cnt,
    signups AS session_purchase_cnt,
    clicks AS session_detail_btn_click_cnt,
    detail_views AS session_detail_view_cnt,
    requests AS session_counsel_cnt,
    if(number = 1, 'Y', 'N') AS is_first_visit_session,
    if(engaged = '1', 'Y', 'N') AS is_engaged_session,
    if(is_login, 'Y', 'N') AS is_login_yn,
    DATE '2025-10-27' AS "current_date"
FROM started
