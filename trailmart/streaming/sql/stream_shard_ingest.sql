SELECT
    shard_name,
    status,
    count(*) AS line_cnt,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp
FROM $load_event_shards
GROUP BY shard_name, status
