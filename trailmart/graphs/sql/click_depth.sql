WITH RECURSIVE
moves AS (FROM $page_transitions WHERE from_path IS NOT NULL),
pages AS (SELECT DISTINCT from_path AS page_path FROM moves),
routes (page_path, click_depth, via_path) USING KEY (page_path) AS (
    SELECT page_path, 0, NULL::VARCHAR
    FROM pages
    WHERE regexp_full_match(page_path, '/|https?://[^/]+/?')
    UNION ALL
    SELECT to_path, min(click_depth) + 1, min(from_path)
    FROM routes JOIN moves ON from_path = page_path
    WHERE to_path NOT IN (SELECT page_path FROM recurring.routes)
    GROUP BY to_path
)
SELECT page_path, click_depth, via_path FROM pages LEFT JOIN routes USING (page_path)
