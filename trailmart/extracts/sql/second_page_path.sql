SELECT session_key, client_id, user_id, second_page_path
FROM $session_mart
