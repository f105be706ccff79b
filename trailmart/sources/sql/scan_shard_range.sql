SELECT
    right(shard_name, 8) AS shard_day,
    shard_name,
    count(*) FILTER (status = 'loaded') AS event_cnt,
    count(*) FILTER (event_name = 'page_view') AS pageview_cnt,
    count(*) FILTER (contains(page_title, '청약진행')) AS funnel_cnt,
    count(DISTINCT user_pseudo_id) AS client_cnt
FROM $load_event_shards
WHERE regexp_full_match(shard_name, 'events_(intraday_)?[0-9]{8}')
    AND right(shard_name, 8) BETWEEN '20250827' AND '20250831'
GROUP BY shard_name
QUALIFY row_number() OVER (PARTITION BY shard_day ORDER BY contains(shard_name, 'intraday')) = 1
