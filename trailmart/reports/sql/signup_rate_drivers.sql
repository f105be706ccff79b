WITH observations AS (
    SELECT
        *,
        unnest(['source', 'medium', 'campaign_name', 'platform', 'operating_system']) AS dimension,
        unnest([
            last_click.source, last_click.medium, last_click.campaign_name, platform,
            operating_system
        ]) AS observed
    FROM $session_events
),
sessions AS (
    SELECT
        dimension,
        any_value(observed ORDER BY event_timestamp, observed) AS segment,
        min(event_timestamp) < epoch_us(TIMESTAMP '2025-10-13') AS is_before,
        bool_or(is_signup) AS converted
    FROM observations
    GROUP BY client_id, session_id, dimension
),
segments AS (
    SELECT
        dimension,
        segment,
        count(*) FILTER (is_before) AS sessions_before,
        count(*) FILTER (NOT is_before) AS sessions_after,
        count(*) FILTER (is_before AND converted) AS converted_before,
        count(*) FILTER (NOT is_before AND converted) AS converted_after
    FROM sessions
    GROUP BY ALL
),
rates AS (
    SELECT
        *,
        sessions_before / nullif(sum(sessions_before) OVER (PARTITION BY dimension), 0) AS s0,
        sessions_after / nullif(sum(sessions_after) OVER (PARTITION BY dimension), 0) AS s1,
        coalesce(converted_before / nullif(sessions_before, 0), converted_after / sessions_after)
            AS r0,
        if(sessions_after > 0, converted_after / sessions_after, r0) AS r1
    FROM segments
)
SELECT
    * EXCLUDE (s0, s1, r0, r1),
    (s1 - s0) * (r0 + r1) / 2 AS mix_effect,
    (r1 - r0) * (s0 + s1) / 2 AS rate_effect
FROM rates
