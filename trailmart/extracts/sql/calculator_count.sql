SELECT session_key, client_id, user_id, session_calc_cnt AS calc_cnt
FROM $session_mart
