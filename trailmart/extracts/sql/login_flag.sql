SELECT client_id, event_timestamp, event_name, user_id, if(is_login, 'Y', 'N') AS is_login_yn
FROM $flat_events
