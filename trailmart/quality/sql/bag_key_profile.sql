WITH entries AS (
    SELECT event_name, 'event_params' AS bag, unnest(event_params) AS entry FROM tracked_events
    UNION ALL SELECT event_name, 'user_properties', unnest(user_properties) FROM tracked_events
),
profile AS (
    SELECT
        event_name,
        bag,
        entry.key AS bag_key,
        count(*) AS entry_cnt,
        count(entry.value.string_value) AS string_cnt,
        count(entry.value.int_value) AS int_cnt,
        max(length(entry.value.string_value))::INTEGER AS max_length
    FROM entries
    WHERE entry IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    EXISTS (FROM attribute_plan AS p WHERE p.bag = profile.bag AND p.bag_key = profile.bag_key)
        AS is_planned
FROM profile
