WITH journeys AS (
    SELECT
        insurance_name,
        min(event_timestamp) FILTER (is_view AND on_detail) AS viewed,
        list(event_timestamp) FILTER (is_quote) AS quotes,
        list(event_timestamp) FILTER (is_view AND on_application) AS applications,
        list(event_timestamp) FILTER (is_signup) AS signups
    FROM $client_events
    WHERE insurance_name != ''
    GROUP BY client_id, insurance_name
),
stages AS (
    SELECT
        insurance_name,
        viewed + 14 * 86400000000 AS deadline,
        list_min([t FOR t IN quotes IF t BETWEEN viewed AND deadline]) AS quoted,
        list_min([t FOR t IN applications IF t BETWEEN quoted AND deadline]) AS applied,
        list_min([t FOR t IN signups IF t BETWEEN applied AND deadline]) AS signed
    FROM journeys
    WHERE viewed IS NOT NULL
)
SELECT
    insurance_name,
    count(*) AS viewed_cnt,
    count(quoted) AS quoted_cnt,
    count(applied) AS applied_cnt,
    count(signed) AS signed_cnt
FROM stages
GROUP BY insurance_name
