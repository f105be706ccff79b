WITH observations AS (
    SELECT
        client_id,
        event_timestamp AS valid_from,
        unnest(['up_mid', 'up_platform_Channel', 'up_age', 'up_gender']) AS property_key,
        unnest([mid, platform_channel, age, gender]) AS observed
    FROM $client_events
),
changes AS (
    SELECT client_id, property_key, valid_from, max(observed) AS property_value
    FROM observations
    WHERE observed IS NOT NULL
    GROUP BY client_id, property_key, valid_from
    QUALIFY property_value IS DISTINCT FROM
        lag(property_value) OVER (PARTITION BY client_id, property_key ORDER BY valid_from)
)
SELECT
    client_id, property_key, row_number() OVER history AS version, property_value, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY client_id, property_key ORDER BY valid_from)
