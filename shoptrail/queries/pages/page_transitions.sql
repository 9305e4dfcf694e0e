SELECT page AS from_page, next_page AS to_page,
    count(*) AS transitions,
    count(DISTINCT (user_id, session_id)) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM ordered_views
WHERE next_page IS NOT NULL
GROUP BY page, next_page
