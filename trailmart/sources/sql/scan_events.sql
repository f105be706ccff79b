SELECT
    event_date, event_timestamp, event_name, user_pseudo_id, operating_system, session_id,
    page_title, len(event_params)::INTEGER AS param_cnt
FROM $flat_events
