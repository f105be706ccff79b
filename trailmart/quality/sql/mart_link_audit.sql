WITH pages AS (FROM $page_mart),
sessions AS (FROM $session_mart),
users AS (FROM $user_mart),
funnel AS (FROM $funnel_a_mart),
children AS (
    SELECT
        'event_to_session' AS link, session_key AS key,
        (SELECT count(*) FROM sessions WHERE session_key = c.session_key) AS parents
    FROM $event_mart AS c
    UNION ALL
    SELECT
        'page_to_session', session_key,
        (SELECT count(*) FROM sessions WHERE session_key = c.session_key)
    FROM pages AS c
    UNION ALL
    SELECT 'session_to_user', user_key, (SELECT count(*) FROM users WHERE user_key = c.user_key)
    FROM sessions AS c
    UNION ALL
    SELECT 'funnel_to_user', user_key, (SELECT count(*) FROM users WHERE user_key = c.user_key)
    FROM funnel AS c
    UNION ALL
    SELECT 'funnel_to_page', page_key, (SELECT count(*) FROM pages WHERE page_key = c.page_key)
    FROM funnel AS c
)
SELECT
    link,
    count(parents) AS child_rows,
    count(parents) - count(key) AS null_key_rows,
    count(key) FILTER (parents = 0) AS orphan_rows,
    count(key) FILTER (parents > 1) AS ambiguous_rows,
    coalesce(sum(parents), 0)::BIGINT AS joined_rows
FROM unnest(
    ['event_to_session', 'page_to_session', 'session_to_user', 'funnel_to_user', 'funnel_to_page']
) AS links (link)
LEFT JOIN children USING (link)
GROUP BY link
