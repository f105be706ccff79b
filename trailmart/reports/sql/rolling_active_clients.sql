WITH activity AS (SELECT DISTINCT client_id, utc_date, is_active_user FROM $client_events)
SELECT
    activity_date,
    count(DISTINCT client_id) FILTER (activity_date = utc_date) AS active_1d,
    count(DISTINCT client_id) FILTER (activity_date - utc_date < 7) AS active_7d,
    count(DISTINCT client_id) AS active_28d,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM (SELECT DISTINCT utc_date AS activity_date FROM activity)
LEFT JOIN activity ON is_active_user AND utc_date BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
