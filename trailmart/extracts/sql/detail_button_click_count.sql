SELECT session_key, client_id, user_id, session_detail_btn_click_cnt AS detail_btn_click_cnt
FROM $session_mart
