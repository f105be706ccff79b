WITH RECURSIVE
sessions AS (SELECT paths, count(*) OVER () AS listed FROM $session_page_sequence),
matches AS (
    SELECT []::VARCHAR[] AS pattern, paths AS rest, listed FROM sessions
    UNION ALL
    SELECT list_append(pattern, path), rest[list_position(rest, path) + 1:], listed
    FROM (SELECT *, unnest(list_distinct(rest)) AS path FROM matches WHERE len(pattern) < 5)
    QUALIFY count(*) OVER (PARTITION BY pattern, path) >= greatest(3, 0.002 * listed)
)
SELECT pattern, count(*) AS session_cnt, count(*) / listed AS support
FROM matches
WHERE len(pattern) >= 2
GROUP BY pattern, listed
