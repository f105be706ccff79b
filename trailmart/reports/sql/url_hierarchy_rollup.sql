SELECT
    '/' || coalesce(array_to_string(folders[1:level], '/'), '') AS node,
    level::INTEGER AS depth,
    count(*) AS view_cnt,
    count(*) FILTER (level = len(folders)) AS own_view_cnt,
    count(DISTINCT folders[level + 1]) AS child_cnt,
    count(DISTINCT session_key) AS session_cnt
FROM (SELECT session_key, folders, unnest(range(len(folders) + 1)) AS level FROM $ordered_views)
GROUP BY ALL
