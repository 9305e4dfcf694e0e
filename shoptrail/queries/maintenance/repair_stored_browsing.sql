SELECT user_id, session_id, browse_timestamp, min(page) AS page, count(*) AS copies
FROM stored_rows
WHERE browse_timestamp IS NOT NULL
    AND length(user_id) <= 50 AND length(session_id) <= 50 AND length(page) <= 50
GROUP BY ALL
