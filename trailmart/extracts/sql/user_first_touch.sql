SELECT user_key, make_timestamp(min(event_timestamp)) AS user_first_touch_timestamp
FROM $flat_events
GROUP BY user_key
