SELECT session_key, client_id, user_id, is_engaged_session
FROM $session_mart
