WITH placed AS (
    SELECT
        session_key,
        user_key,
        unnest([1, 2, 3, 4]) AS depth,
        unnest([page_title_1depth, page_title_2depth, page_title_3depth, page_title_4depth])
            AS node,
        unnest([NULL, page_title_1depth, page_title_2depth, page_title_3depth]) AS parent
    FROM $page_mart
),
nodes AS (
    SELECT
        depth, node, parent,
        count(*) AS view_cnt,
        count(DISTINCT session_key) AS session_cnt,
        count(DISTINCT user_key) AS user_cnt
    FROM placed
    WHERE node IS NOT NULL
    GROUP BY ALL
)
SELECT
    nodes.*,
    nodes.view_cnt / coalesce(above.view_cnt, (SELECT sum(view_cnt) FROM nodes WHERE depth = 1))
        AS parent_share
FROM nodes
LEFT JOIN nodes AS above ON above.depth = nodes.depth - 1 AND above.node = nodes.parent
