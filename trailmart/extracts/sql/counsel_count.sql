SELECT session_key, client_id, user_id, session_counsel_cnt AS counsel_cnt
FROM $session_mart
