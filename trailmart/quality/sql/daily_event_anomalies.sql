WITH counts AS (
    SELECT event_name_1depth, make_timestamp(event_timestamp)::DATE AS activity_date, count(*) AS n
    FROM $event_mart
    WHERE event_timestamp IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT activity_date) FROM counts)) AS activity_date
    FROM (SELECT DISTINCT event_name_1depth FROM counts)
),
cells AS (
    SELECT event_name_1depth, activity_date, coalesce(n, 0) AS event_cnt
    FROM grid LEFT JOIN counts USING (event_name_1depth, activity_date)
),
history AS (
    SELECT
        *,
        list(event_cnt) OVER (
            PARTITION BY event_name_1depth ORDER BY activity_date
            ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
        ) AS past
    FROM cells
)
SELECT
    * EXCLUDE (past),
    if(len(past) >= 7, list_avg(past), NULL) AS baseline_mean,
    if(len(past) >= 7, list_stddev_samp(past), NULL) AS baseline_stddev,
    if(list_unique(past) > 1, (event_cnt - baseline_mean) / baseline_stddev, NULL) AS z_score
FROM history
