SELECT user_pseudo_id, event_timestamp, event_name, entry_position, unnest(entry.value)
FROM (
    SELECT
        *,
        unnest(event_params) AS entry,
        generate_subscripts(event_params, 1)::INTEGER AS entry_position
    FROM tracked_events
)
WHERE entry.key = 'ga_session_id'
