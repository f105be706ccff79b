WITH timeline AS (FROM $client_events WHERE insurance_name != '')
SELECT
    signup.client_id,
    signup.insurance_name,
    signup.event_timestamp AS signup_timestamp,
    quote.event_timestamp AS quote_timestamp,
    quote.insu_cvrg_combine,
    quote.insu_period,
    quote.insu_grt_amount,
    try_cast(regexp_extract(replace(quote.insu_grt_amount, ',', ''), '^[0-9]{1,18}\z') AS BIGINT)
        AS coverage_amount
FROM timeline AS signup
LEFT JOIN timeline AS quote
    ON quote.is_quote
    AND quote.client_id = signup.client_id
    AND quote.insurance_name = signup.insurance_name
    AND quote.event_timestamp <= signup.event_timestamp
WHERE signup.is_signup
QUALIFY row_number() OVER (
    PARTITION BY signup.client_id, signup.insurance_name, signup.event_timestamp
    ORDER BY
        quote.event_timestamp DESC, quote.insu_cvrg_combine DESC NULLS LAST,
        quote.insu_period DESC NULLS LAST, quote.insu_grt_amount DESC NULLS LAST
) = 1
