SELECT
    client_id, event_timestamp, event_name, last_click.source AS session_source,
    last_click.medium AS session_medium, last_click.campaign_name AS session_campaign,
    last_click.term AS session_term, last_click.content AS session_content
FROM $flat_events
