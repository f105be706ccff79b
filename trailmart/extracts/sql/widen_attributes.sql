SELECT client_id, event_timestamp, event_name, COLUMNS('^(tab|findprod|insu)_')
FROM $flat_events
