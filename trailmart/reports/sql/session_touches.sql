-- Each session's traffic source, and whether it converted.
SELECT
    client_id,
    session_id,
    coalesce(any_value(last_click.source ORDER BY event_timestamp, last_click.source), '(not set)')
        AS source,
    bool_or(is_signup) AS converted
FROM $session_events
GROUP BY client_id, session_id
