WITH RECURSIVE
uses AS (
    SELECT DISTINCT user_pseudo_id AS client_id, nullif(user_id, '') AS login
    FROM tracked_events
    WHERE user_pseudo_id IS NOT NULL
),
reachable AS (
    SELECT client_id, client_id AS origin FROM uses
    UNION
    SELECT other.client_id, origin
    FROM reachable
    JOIN uses AS own USING (client_id)
    JOIN uses AS other ON other.login = own.login
    WHERE origin < other.client_id
),
members AS (SELECT client_id, min(origin) AS identity_id FROM reachable GROUP BY client_id)
SELECT DISTINCT
    client_id,
    identity_id,
    count(DISTINCT client_id) OVER (PARTITION BY identity_id) AS client_cnt,
    count(DISTINCT login) OVER (PARTITION BY identity_id) AS login_cnt
FROM members JOIN uses USING (client_id)
