WITH RECURSIVE sessions AS (SELECT DISTINCT user_id, session_id FROM clean_views),
reachable AS (
    SELECT user_id, user_id AS other FROM sessions
    UNION
    SELECT r.user_id, b.user_id
    FROM reachable r
    JOIN sessions a ON a.user_id = r.other
    JOIN sessions b ON b.session_id = a.session_id
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
