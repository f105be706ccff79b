SELECT * FROM $scan_events WHERE event_date = '20251025'
