SELECT session_key, event_timestamp, page_title, funnel_step
FROM $application_events
