WITH sessions AS (FROM $session_touches),
pairs AS (
    SELECT
        touch.source,
        touch.session_id = min(touch.session_id) OVER journey AS is_first,
        touch.session_id = won.session_id AS is_last,
        1 / count(*) OVER journey AS share
    FROM sessions AS won
    JOIN sessions AS touch
        ON touch.client_id = won.client_id
        AND won.session_id::HUGEINT - touch.session_id BETWEEN 0 AND 2592000
    WHERE won.converted
    WINDOW journey AS (PARTITION BY won.client_id, won.session_id)
)
SELECT
    source,
    count(*) AS touch_cnt,
    count(*) FILTER (is_first) AS first_credit,
    count(*) FILTER (is_last) AS last_credit,
    sum(share) AS linear_credit
FROM pairs
GROUP BY source
