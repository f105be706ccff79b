WITH clients AS (
    SELECT
        any_value(age ORDER BY event_timestamp DESC, age DESC) AS age,
        any_value(gender ORDER BY event_timestamp DESC, gender DESC) AS gender,
        any_value(platform_channel ORDER BY event_timestamp DESC, platform_channel DESC)
            AS platform_channel,
        bool_or(is_quote) AS quoted,
        bool_or(is_signup) AS signed_up,
        count(*) FILTER (is_view) AS views
    FROM $client_events
    GROUP BY client_id
)
SELECT
    grouping(age, gender, platform_channel)::INTEGER AS rolled_up,
    age, gender, platform_channel,
    count(*) AS client_cnt,
    count(*) FILTER (quoted) AS calc_client_cnt,
    count(*) FILTER (signed_up) AS signup_client_cnt,
    sum(views)::BIGINT AS pageview_cnt
FROM clients
GROUP BY CUBE (age, gender, platform_channel)
HAVING count(*) > 0
