SELECT session_key, event_timestamp, page_title, insurance_name
FROM $application_events
