-- Every event on an application page, with all its attributes and its parsed step.
WITH parsed AS (
    SELECT
        *,
        regexp_extract(
            string_split(page_title, '>')[4], '(?s)^([0-9]+)[.]([0-9]*)(.*)', ['n', 'm', 'rest']
        ) AS parts
    FROM $flat_events
    WHERE on_application
)
SELECT
    * EXCLUDE (parts),
    event_timestamp || session_key AS funnel_key,
    page_title || session_key || event_timestamp AS page_key,
    if(parts.n != '', parts.n, '0') AS funnel_step,
    if(parts.m != '', parts.m, '0') AS funnel_step_detail,
    if(
        parts.m != '' AND NOT contains(parts.rest, chr(10)),
        regexp_replace(parts.rest, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g'),
        NULL
    ) AS funnel_step_name
FROM parsed
