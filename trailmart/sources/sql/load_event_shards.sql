WITH documents AS (
    SELECT *, CASE WHEN json_valid(json_line) THEN json_line::JSON END AS doc FROM shard_lines
),
judged AS (
    SELECT
        line_id,
        shard_name,
        CASE
            WHEN regexp_full_match(coalesce(json_line, ''), '[\t-\r ]*') THEN 'blank'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN regexp_full_match(doc ->> 'event_timestamp', '-?[0-9]+')
                AND try_cast(doc ->> 'event_timestamp' AS BIGINT) IS NOT NULL THEN 'loaded'
            ELSE 'bad_timestamp'
        END AS status,
        CASE WHEN status = 'loaded' THEN doc END AS event
    FROM documents
),
bags AS (
    SELECT
        *,
        CASE WHEN json_type(event -> 'event_params') = 'ARRAY'
            THEN json_extract(event, '$.event_params[*]') END AS params
    FROM judged
)
SELECT
    line_id,
    shard_name,
    status,
    (event ->> 'event_timestamp')::BIGINT AS event_timestamp,
    event ->> 'event_name' AS event_name,
    event ->> 'user_pseudo_id' AS user_pseudo_id,
    event ->> '$.device.operating_system' AS operating_system,
    try_cast(
        [p FOR p IN params IF (p ->> 'key') = 'ga_session_id'][1] ->> '$.value.int_value' AS BIGINT
    ) AS session_id,
    [p FOR p IN params IF (p ->> 'key') = 'page_title'][1] ->> '$.value.string_value' AS page_title,
    len(params)::INTEGER AS param_cnt
FROM bags
