SELECT user_key, sum(session_seconds) AS user_total_session_time
FROM $user_session_duration
GROUP BY user_key
