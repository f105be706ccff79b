SELECT
    event_date,
    count(*) FILTER (side = 'stored') AS stored_cnt,
    count(*) FILTER (side = 'delivered') AS delivered_cnt,
    count(*) FILTER (side = 'inserted') AS inserted_cnt,
    delivered_cnt - inserted_cnt AS skipped_cnt,
    stored_cnt + inserted_cnt AS merged_cnt
FROM (
    SELECT event_date, 'stored' AS side FROM tracked_events
    UNION ALL SELECT event_date, 'delivered' FROM event_feed
    UNION ALL SELECT event_date, 'inserted' FROM $unseen_events
)
GROUP BY event_date
