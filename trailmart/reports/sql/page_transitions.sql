WITH moves AS (
    SELECT
        client_id,
        session_id,
        unnest(list_prepend(NULL, paths)) AS from_path,
        unnest(list_append(paths, NULL)) AS to_path
    FROM $session_page_sequence
)
SELECT
    from_path,
    to_path,
    count(*) AS move_cnt,
    count(DISTINCT (client_id, session_id)) AS session_cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS move_share
FROM moves
GROUP BY from_path, to_path
