WITH timeline AS (FROM $session_events),
uses AS (
    SELECT client_id, session_id, event_timestamp AS used, findprod_age, findprod_gender
    FROM timeline
    WHERE findprod_age IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id, session_id
        ORDER BY event_timestamp, findprod_age, findprod_gender NULLS FIRST
    ) = 1
),
sessions AS (
    SELECT
        uses.*,
        first(insurance_name ORDER BY event_timestamp, insurance_name)
            FILTER (is_view AND on_detail AND insurance_name != '') AS insurance_name,
        bool_or(is_signup) AS signed_up
    FROM uses JOIN timeline USING (client_id, session_id)
    WHERE event_timestamp >= used
    GROUP BY ALL
)
SELECT
    findprod_age, findprod_gender, insurance_name,
    count(*) AS session_cnt,
    count(*) FILTER (signed_up) AS signup_session_cnt
FROM sessions
GROUP BY ALL
