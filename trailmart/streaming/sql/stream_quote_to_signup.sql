WITH tracked_events AS (FROM event_feed),
steps AS (FROM $session_events WHERE insurance_name != '')
SELECT
    quote.delivery_id AS quote_delivery_id,
    signup.delivery_id AS signup_delivery_id,
    client_id,
    session_id,
    insurance_name,
    (signup.event_timestamp - quote.event_timestamp) / 1e6 AS seconds_between
FROM steps AS quote
JOIN steps AS signup USING (client_id, session_id, insurance_name)
WHERE quote.is_quote AND signup.is_signup AND seconds_between BETWEEN 0 AND 3600
