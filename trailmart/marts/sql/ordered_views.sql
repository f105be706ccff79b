-- Every page view with its place in the session and the parts of its URL.
SELECT
    *,
    row_number() OVER visit AS page_order,
    lead(event_timestamp) OVER visit AS next_timestamp,
    count(*) OVER (PARTITION BY session_key) AS session_views,
    CASE
        WHEN regexp_matches(page_path, '^https?://[^/]+/')
            THEN regexp_replace(page_path, '^https?://[^/]+', '')
        WHEN starts_with(page_path, '/') THEN page_path
        ELSE '/'
    END AS clean_path,
    [part FOR part IN string_split(clean_path, '/') IF part != ''] AS folders
FROM $flat_events
WHERE is_view
WINDOW visit AS (
    PARTITION BY session_key
    ORDER BY
        event_timestamp NULLS FIRST, page_location NULLS FIRST, page_title NULLS FIRST,
        user_key NULLS FIRST, page_referrer NULLS FIRST, last_click.source NULLS FIRST,
        last_click.medium NULLS FIRST, last_click.campaign_name NULLS FIRST,
        last_click.term NULLS FIRST, last_click.content NULLS FIRST, platform_channel NULLS FIRST
)
