SELECT session_key, client_id, user_id, session_event_cnt AS event_cnt
FROM $session_mart
