SELECT session_key, client_id, user_id, landing_page_path
FROM $session_mart
