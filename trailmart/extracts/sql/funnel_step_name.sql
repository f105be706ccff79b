SELECT session_key, event_timestamp, page_title, funnel_step_name
FROM $application_events
