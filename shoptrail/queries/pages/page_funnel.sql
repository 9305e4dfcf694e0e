WITH RECURSIVE steps (step_no, step_name) AS (
    VALUES (1, 'PAGE1'), (2, 'PAGE2'), (3, 'PAGE3'), (4, 'PURCHASE')
),
events AS (
    SELECT user_id, session_id, view_s AS epoch_s, step_no
    FROM clean_views JOIN steps ON step_name = page
    UNION ALL
    SELECT user_id, session_id, purchase_s, 4 FROM clean_purchases
),
reached AS (
    SELECT user_id, session_id, step_no, min(epoch_s) AS start_s, min(epoch_s) AS reached_s
    FROM events
    WHERE step_no = 1
    GROUP BY ALL
    UNION ALL
    SELECT user_id, session_id, e.step_no, start_s, min(epoch_s)
    FROM reached r JOIN events e USING (user_id, session_id)
    WHERE e.step_no = r.step_no + 1 AND epoch_s > reached_s
    GROUP BY ALL
)
SELECT step_no, step_name,
    count(start_s) AS sessions,
    count(start_s) / nullif(lag(count(start_s)) OVER (ORDER BY step_no), 0) AS share_of_previous,
    avg(reached_s - start_s) AS avg_seconds
FROM steps LEFT JOIN reached USING (step_no)
GROUP BY step_no, step_name
