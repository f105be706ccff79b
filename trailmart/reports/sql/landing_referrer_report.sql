WITH landings AS (
    SELECT
        session_source,
        nullif(regexp_extract(page_referrer, '://([^/:?#]*)', 1), '') AS host,
        regexp_extract(split_part(page_location, '#', 1), '(?s)[?](.*)', 1) AS query,
        [piece[12:] FOR piece IN string_split(query, '&') IF starts_with(piece, 'utm_source=')][1]
            AS utm_source
    FROM $page_mart
    WHERE session_key IS NOT NULL AND is_landing_page = 'Y'
)
SELECT
    list_aggregate(
        [if(ascii(letter) < 128, lower(letter), letter) FOR letter IN string_split(host, '')],
        'string_agg', ''
    ) AS referrer_host,
    utm_source,
    count(*) AS session_cnt,
    count(*) FILTER (session_source = utm_source) AS matching_cnt,
    count(*) FILTER (session_source IS NULL) AS unattributed_cnt
FROM landings
GROUP BY ALL
