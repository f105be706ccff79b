WITH views AS (
    SELECT
        *,
        regexp_extract(split_part(page_location, '#', 1), '(?s)[?](.*)', 1) AS query,
        [piece[3:] FOR piece IN string_split(query, '&') IF starts_with(piece, 'q=')][1] AS raw,
        coalesce(try(url_decode(replace(raw, '+', ' '))), raw) AS decoded,
        nullif(trim(regexp_replace(decoded, '[\t-\r\x{85}\pZ]+', ' ', 'g')), '') AS search_term
    FROM $session_events
    WHERE is_view AND page_path IS NOT NULL
),
ordered AS (
    SELECT *, lead(page_path) OVER visit AS next_path, lead(search_term) OVER visit AS next_term
    FROM views
    WINDOW visit AS (PARTITION BY client_id, session_id ORDER BY event_timestamp, page_location)
)
SELECT
    search_term,
    count(*) AS search_cnt,
    count(DISTINCT (client_id, session_id)) AS session_cnt,
    count(next_term) AS refined_cnt,
    count(*) - count(next_path) AS exit_cnt,
    1 - (refined_cnt + exit_cnt) / search_cnt AS success_rate
FROM ordered
WHERE search_term IS NOT NULL AND next_term IS DISTINCT FROM search_term
GROUP BY search_term
