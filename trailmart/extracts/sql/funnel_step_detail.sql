SELECT session_key, event_timestamp, page_title, funnel_step_detail
FROM $application_events
