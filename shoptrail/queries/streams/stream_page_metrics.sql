SELECT payload AS page_num,
    count(DISTINCT user_id) AS visited,
    count(DISTINCT session_id) AS popularity,
    count(*) AS row_count
FROM valid_events
WHERE feed = 'page_views'
GROUP BY payload
