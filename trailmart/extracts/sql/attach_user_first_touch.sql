SELECT client_id, user_id, mid, user_first_touch_timestamp
FROM $user_mart
