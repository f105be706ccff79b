WITH started AS (
    SELECT
        *,
        make_timestamp(
            1000000 * if(session_id BETWEEN -62135596800 AND 253402300799, session_id, NULL)
        ) AS start
    FROM $flat_events
)
SELECT
    client_id, event_timestamp, event_name, session_id,
    start::DATE AS session_start_date,
    strftime(start, '%H:%M:%S') AS session_start_time
FROM started
