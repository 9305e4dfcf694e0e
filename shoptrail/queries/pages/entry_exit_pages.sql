SELECT page,
    count(*) AS views,
    count(*) FILTER (position = 1) AS entries,
    count(*) FILTER (next_page IS NULL) AS exits,
    count(*) FILTER (position = 1 AND next_page IS NULL AND buys IS NULL) AS bounces,
    count(*) FILTER (position = 1 AND buys) AS buying_entries,
    buying_entries / nullif(entries, 0) AS conversion_rate
FROM ordered_views
LEFT JOIN (SELECT DISTINCT user_id, session_id, true AS buys FROM clean_purchases)
    USING (user_id, session_id)
GROUP BY page
