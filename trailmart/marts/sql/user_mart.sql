WITH lifetimes AS (
    SELECT
        user_key,
        make_timestamp(min(first_timestamp)) AS first_seen,
        sum(last_timestamp - first_timestamp)::BIGINT / 1e6 AS seconds
    FROM $user_session_duration
    GROUP BY user_key
)
SELECT
    user_key, client_id, user_id, mid,
    any_value(platform_channel ORDER BY event_timestamp NULLS FIRST, platform_channel)
        AS platform_channel,
    any_value(gender ORDER BY event_timestamp NULLS FIRST, gender) AS gender,
    any_value(age ORDER BY event_timestamp NULLS FIRST, age) AS age,
    any_value(operating_system ORDER BY event_timestamp NULLS FIRST, operating_system)
        AS operating_system,
    any_value(source ORDER BY event_timestamp NULLS FIRST, source) AS traffic_source,
    any_value(medium ORDER BY event_timestamp NULLS FIRST, medium) AS traffic_medium,
    any_value(name ORDER BY event_timestamp NULLS FIRST, name) AS traffic_campaign,
    first_seen AS user_first_touch_timestamp,
    count(*) AS user_event_cnt,
    count(*) FILTER (is_view) AS user_pageview_cnt,
    count(DISTINCT session_id) AS user_session_cnt,
    coalesce(seconds, 0) AS user_total_session_time,
    count(*) FILTER (is_quote) AS user_calc_cnt,
    count(*) FILTER (is_signup) AS user_purchase_cnt,
    count(*) FILTER (is_click) AS user_detail_btn_click_cnt,
    count(*) FILTER (is_view AND on_detail) AS user_detail_view_cnt,
    count(*) FILTER (is_counsel) AS user_counsel_cnt,
    bool_or(is_active_user) AS is_active_user,
    if(is_login, 'Y', 'N') AS is_login_yn,
    DATE '2025-10-27' AS "current_date"
FROM (SELECT *, first_touch.* FROM $flat_events WHERE list_contains(param_keys, 'ga_session_id'))
LEFT JOIN lifetimes USING (user_key)
GROUP BY user_key, client_id, user_id, mid, is_login, first_seen, seconds
