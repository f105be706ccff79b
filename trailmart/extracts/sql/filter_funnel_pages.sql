SELECT session_key, event_timestamp, page_title, event_name
FROM $application_events
