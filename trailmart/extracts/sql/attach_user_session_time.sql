SELECT client_id, user_id, mid, user_total_session_time
FROM $user_mart
