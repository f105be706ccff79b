WITH remaining AS (
    FROM tracked_events
    ANTI JOIN (FROM $flat_events WHERE findprod_persInfo_yn = 'N') USING (user_pseudo_id)
)
SELECT table_name, old.size AS rows_before, new.size AS rows_after, new.seconds AS seconds_after
FROM $table_sizes AS old
JOIN (WITH tracked_events AS (FROM remaining) FROM $table_sizes) AS new USING (table_name)
