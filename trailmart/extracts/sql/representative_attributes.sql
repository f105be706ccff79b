SELECT
    session_key, client_id, user_id, platform_channel AS platform, operating_system,
    traffic_source AS session_source, traffic_medium AS session_medium,
    traffic_campaign AS session_campaign, traffic_term AS session_term,
    traffic_content AS session_content
FROM $session_mart
