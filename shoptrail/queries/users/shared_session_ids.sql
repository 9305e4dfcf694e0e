SELECT session_id,
    count(DISTINCT user_id) AS users,
    count(*) AS views,
    min(browse_timestamp) AS first_time,
    max(browse_timestamp) AS last_time,
    first(user_id ORDER BY own_views DESC, user_id) AS top_user_id
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, session_id) AS own_views FROM clean_views)
GROUP BY session_id
HAVING users > 1
