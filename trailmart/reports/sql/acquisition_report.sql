WITH clients AS (
    SELECT
        date_trunc('week', min(utc_date))::DATE AS first_week,
        first(
            first_touch ORDER BY
                event_timestamp, first_touch.source, first_touch.medium NULLS FIRST,
                first_touch.name NULLS FIRST
        ) FILTER (first_touch.source IS NOT NULL) AS channel,
        count(DISTINCT session_id) AS sessions,
        bool_or(is_login) AS logged_in,
        bool_or(is_signup) AS signed_up
    FROM $client_events
    GROUP BY client_id
)
SELECT
    first_week,
    channel.source,
    channel.medium,
    channel.name AS campaign,
    count(*) AS client_cnt,
    count(*) FILTER (sessions > 1) AS returning_client_cnt,
    count(*) FILTER (logged_in) AS login_client_cnt,
    count(*) FILTER (signed_up) AS signup_client_cnt
FROM clients
GROUP BY ALL
