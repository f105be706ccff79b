WITH bags AS (
    SELECT 'event_params' AS bag, event_params AS entries FROM tracked_events
    UNION ALL SELECT 'user_properties', user_properties FROM tracked_events
),
found AS (
    SELECT
        attribute_name,
        [entry.value FOR entry IN entries IF entry.key = bag_key] AS matches,
        matches[1].string_value AS text,
        matches[1].int_value::VARCHAR AS number,
        if(slot = 'string_value', text, number) AS planned,
        if(slot = 'string_value', number, text) AS other
    FROM attribute_plan AS plan
    LEFT JOIN bags ON bags.bag = plan.bag AND slot IN ('string_value', 'int_value')
)
SELECT
    attribute_name,
    count(*) FILTER (len(matches) > 0) AS present_cnt,
    count(*) FILTER (len(matches) > 1) AS repeated_cnt,
    count(planned) AS filled_cnt,
    count(other) FILTER (planned IS NULL) AS wrong_slot_cnt,
    count(DISTINCT planned) AS distinct_value_cnt,
    count(planned) / (SELECT nullif(count(*), 0) FROM tracked_events) AS fill_rate
FROM found
GROUP BY attribute_name
