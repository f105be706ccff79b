SELECT client_id, user_id, mid, is_active_user
FROM $user_mart
