SELECT
    insurance_name, option_name, option_value,
    count(*) AS quote_cnt,
    count(DISTINCT user_key) AS user_cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY insurance_name, option_name) AS option_share
FROM (FROM $flat_events WHERE is_quote AND insurance_name != '')
UNPIVOT (option_value FOR option_name IN (COLUMNS('^insu_')))
GROUP BY insurance_name, option_name, option_value
