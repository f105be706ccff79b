SELECT
    page_title || session_key || event_timestamp AS page_key,
    user_key, session_key, event_timestamp, page_title, page_location, page_path, page_referrer,
    page_order,
    crumbs[1] AS page_title_1depth,
    page_title_1depth || '>' || crumbs[2] AS page_title_2depth,
    page_title_2depth || '>' || crumbs[3] AS page_title_3depth,
    if(len(crumbs) > 3, array_to_string(crumbs, '>'), NULL) AS page_title_4depth,
    '/' || folders[1] AS page_loc_1depth,
    page_loc_1depth || '/' || folders[2] AS page_loc_2depth,
    page_loc_2depth || '/' || folders[3] AS page_loc_3depth,
    if(len(folders) > 3, clean_path, NULL) AS page_loc_4depth,
    if(
        next_timestamp IS NULL,
        if(session_views > 1, -1, 0),
        (next_timestamp - event_timestamp) / 1e6
    ) AS page_stay_seconds,
    if(page_order = 1, 'Y', 'N') AS is_landing_page,
    if(page_stay_seconds = -1, 'Y', 'N') AS is_last_page,
    last_click.source AS session_source,
    last_click.medium AS session_medium,
    last_click.campaign_name AS session_campaign,
    last_click.term AS session_term,
    last_click.content AS session_content,
    platform_channel,
    DATE '2025-10-27' AS "current_date"
FROM $ordered_views
