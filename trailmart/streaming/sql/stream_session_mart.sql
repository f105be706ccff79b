SELECT
    client_id,
    session_id,
    count(*) AS event_cnt,
    count(*) FILTER (is_view) AS pageview_cnt,
    count(*) FILTER (is_quote) AS calc_cnt,
    count(*) FILTER (is_signup) AS purchase_cnt,
    (max(event_timestamp) - min(event_timestamp)) / 1e6 AS session_seconds,
    any_value(page_path ORDER BY event_timestamp, page_location) FILTER (is_view)
        AS landing_page_path,
    any_value(page_path ORDER BY event_timestamp DESC, page_location DESC) FILTER (is_view)
        AS last_page_path,
    if(bool_or(is_login), 'Y', 'N') AS is_login_yn
FROM $session_events
GROUP BY client_id, session_id
