SELECT session_key, client_id, user_id, is_first_visit_session
FROM $session_mart
