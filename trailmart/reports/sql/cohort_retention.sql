WITH activity AS (
    SELECT
        client_id,
        date_trunc('week', utc_date)::DATE AS week,
        min(week) OVER (PARTITION BY client_id) AS cohort_week
    FROM $client_events
),
cohorts AS (SELECT cohort_week, count(DISTINCT client_id) AS cohort_size FROM activity GROUP BY ALL)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS week_offset,
    count(DISTINCT client_id) AS active_client_cnt,
    cohort_size,
    count(DISTINCT client_id) / cohort_size AS retention_rate
FROM activity JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
