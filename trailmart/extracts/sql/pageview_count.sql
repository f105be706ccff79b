SELECT session_key, client_id, user_id, session_pageview_cnt AS pageview_cnt
FROM $session_mart
