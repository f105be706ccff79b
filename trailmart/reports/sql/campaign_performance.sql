WITH sessions AS (
    SELECT
        client_id,
        first(
            last_click ORDER BY
                event_timestamp, last_click.source, last_click.medium NULLS FIRST,
                last_click.campaign_name NULLS FIRST
        ) FILTER (last_click.source IS NOT NULL) AS channel,
        bool_or(is_quote) AS quoted,
        bool_or(is_counsel) AS asked,
        bool_or(is_signup) AS signed_up
    FROM $session_events
    GROUP BY client_id, session_id
)
SELECT
    channel.source,
    channel.medium,
    channel.campaign_name AS campaign,
    count(*) AS session_cnt,
    count(DISTINCT client_id) AS client_cnt,
    count(*) FILTER (quoted) AS calc_session_cnt,
    count(*) FILTER (asked) AS counsel_session_cnt,
    count(*) FILTER (signed_up) AS signup_session_cnt,
    avg(signed_up::INTEGER) AS signup_rate
FROM sessions
GROUP BY ALL
