WITH RECURSIVE
moves AS (
    SELECT page_path, lead(page_path) OVER visit AS next_path, lead(is_signup) OVER visit AS wins
    FROM $session_events
    WHERE is_view AND page_path IS NOT NULL
    WINDOW visit AS (
        PARTITION BY client_id, session_id ORDER BY event_timestamp, page_location, is_signup
    )
    QUALIFY NOT bool_or(is_signup) OVER visit
),
chances AS (
    SELECT page_path, 0 AS step, count(*) AS move_cnt, 0::DOUBLE AS chance FROM moves GROUP BY ALL
    UNION ALL
    SELECT
        moves.page_path, here.step + 1, here.move_cnt, avg(if(wins, 1, coalesce(there.chance, 0)))
    FROM moves
    JOIN chances AS here USING (page_path)
    LEFT JOIN chances AS there ON there.page_path = moves.next_path
    WHERE here.step < 15
    GROUP BY ALL
)
SELECT page_path, move_cnt, chance AS signup_probability FROM chances WHERE step = 15
