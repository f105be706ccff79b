WITH chosen AS (
    SELECT right(shard_name, 8) AS shard_day, min(shard_name) AS shard_name
    FROM shard_lines
    WHERE regexp_full_match(shard_name, 'events_(intraday_)?[0-9]{8}')
        AND shard_day BETWEEN '20250825' AND '20250831'
    GROUP BY shard_day
),
loaded AS (
    SELECT shard_day, unnest(from_json(json_line, '{
        "event_timestamp": "BIGINT", "event_name": "VARCHAR", "user_pseudo_id": "VARCHAR",
        "user_id": "VARCHAR", "platform": "VARCHAR", "is_active_user": "BOOLEAN",
        "device": {"operating_system": "VARCHAR"},
        "traffic_source": {"source": "VARCHAR", "medium": "VARCHAR", "name": "VARCHAR"},
        "session_traffic_source_last_click": {"manual_campaign": {
            "source": "VARCHAR", "medium": "VARCHAR", "campaign_name": "VARCHAR",
            "content": "VARCHAR", "term": "VARCHAR"
        }},
        "event_params":
            [{"key": "VARCHAR", "value": {"string_value": "VARCHAR", "int_value": "BIGINT"}}],
        "user_properties":
            [{"key": "VARCHAR", "value": {"string_value": "VARCHAR", "int_value": "BIGINT"}}]
    }'))
    FROM shard_lines
    JOIN chosen USING (shard_name)
    WHERE line_id IN (SELECT line_id FROM $load_event_shards WHERE status = 'loaded')
),
tracked_events AS (SELECT *, shard_day AS event_date FROM loaded),
stored AS (
    SELECT 'event_mart' AS mart, event_key AS key, event_order AS control FROM $event_mart
    UNION ALL SELECT 'page_mart', page_key, page_order FROM $page_mart
    UNION ALL SELECT 'session_mart', session_key, session_event_cnt FROM $session_mart
    UNION ALL SELECT 'user_mart', user_key, user_session_cnt FROM $user_mart
    UNION ALL SELECT 'funnel_a_mart', funnel_key, (funnel_step != '0')::INT FROM $funnel_a_mart
    UNION ALL SELECT 'funnel_b_mart', funnel_key, (funnel_step != '0')::INT
        FROM $application_events WHERE event_date = '20250826'
)
SELECT
    mart,
    count(control) AS row_cnt,
    count(DISTINCT key) AS distinct_key_cnt,
    coalesce(sum(control), 0)::BIGINT AS control_total
FROM unnest(
    ['event_mart', 'page_mart', 'session_mart', 'user_mart', 'funnel_a_mart', 'funnel_b_mart']
) AS marts (mart)
LEFT JOIN stored USING (mart)
GROUP BY mart
