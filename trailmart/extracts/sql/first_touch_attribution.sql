SELECT
    client_id, event_timestamp, event_name, first_touch.source AS first_source,
    first_touch.medium AS first_medium, first_touch.name AS first_campaign
FROM $flat_events
