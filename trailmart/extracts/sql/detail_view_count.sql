SELECT session_key, client_id, user_id, session_detail_view_cnt AS detail_view_cnt
FROM $session_mart
