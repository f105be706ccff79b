SELECT client_id, user_id, mid, user_session_cnt
FROM $user_mart
