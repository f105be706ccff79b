WITH checked AS (
    SELECT
        event_date,
        strftime(try_strptime(event_date, '%Y%m%d'), '%Y%m%d') IS DISTINCT FROM
            coalesce(event_date, '') OR event_date < '0001' AS bad_date,
        event_timestamp IS NULL AS no_timestamp,
        coalesce(event_name, '') = '' AS no_name,
        coalesce(client_id, '') = '' AS no_client,
        session_id IS NULL AS no_session,
        coalesce(list_unique(param_keys) < list_count(param_keys), false)
            OR coalesce(list_unique(property_keys) < list_count(property_keys), false) AS repeated,
        bad_date OR no_timestamp OR no_name OR no_client OR no_session OR repeated AS faulty
    FROM $flat_events
)
SELECT
    event_date,
    count(*) AS event_cnt,
    count(*) FILTER (bad_date) AS bad_date_cnt,
    count(*) FILTER (no_timestamp) AS no_timestamp_cnt,
    count(*) FILTER (no_name) AS no_name_cnt,
    count(*) FILTER (no_client) AS no_client_cnt,
    count(*) FILTER (no_session) AS no_session_cnt,
    count(*) FILTER (repeated) AS repeated_key_cnt,
    count(*) FILTER (NOT faulty) AS valid_cnt,
    count(*) FILTER (faulty) AS quarantined_cnt
FROM checked
GROUP BY event_date
