-- The rows of the events and of each mart, and the seconds of the two marts with times.
SELECT 'tracked_events' AS table_name, count(*) AS size, NULL::DOUBLE AS seconds FROM tracked_events
UNION ALL SELECT 'event_mart', count(*), NULL FROM $event_mart
UNION ALL SELECT 'page_mart', count(*), NULL FROM $page_mart
UNION ALL SELECT 'session_mart', count(*), coalesce(sum(session_session_time), 0) FROM $session_mart
UNION ALL SELECT 'user_mart', count(*), coalesce(sum(user_total_session_time), 0) FROM $user_mart
UNION ALL SELECT 'funnel_a_mart', count(*), NULL FROM $funnel_a_mart
UNION ALL SELECT 'funnel_b_mart', count(*), NULL FROM $funnel_b_mart
