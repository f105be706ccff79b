SELECT session_key, client_id, user_id, last_page_path
FROM $session_mart
