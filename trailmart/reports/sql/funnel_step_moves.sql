WITH moves AS (
    SELECT
        insurance_name,
        step AS from_step,
        step_detail AS from_detail,
        lead(step) OVER visit AS to_step,
        lead(step_detail) OVER visit AS to_detail,
        (lead(event_timestamp) OVER visit - event_timestamp) / 1e6 AS seconds
    FROM (SELECT DISTINCT * FROM $step_views)
    WINDOW visit AS (
        PARTITION BY session_key, insurance_name ORDER BY event_timestamp, step, step_detail
    )
)
SELECT
    * EXCLUDE (seconds),
    CASE
        WHEN [to_step, to_detail] > [from_step, from_detail] THEN 'forward'
        WHEN [to_step, to_detail] < [from_step, from_detail] THEN 'back'
        ELSE 'same'
    END AS direction,
    count(*) AS move_cnt,
    quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds
FROM moves
WHERE to_step IS NOT NULL
GROUP BY ALL
