SELECT session_key, client_id, user_id, session_purchase_cnt AS purchase_cnt
FROM $session_mart
