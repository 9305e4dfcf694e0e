SELECT table_name, user_id, session_id, browse_timestamp, count(*) AS copies
FROM (
    SELECT 'stored_browsing' AS table_name, * FROM stored_rows
    UNION ALL BY NAME
    SELECT 'user_total_journey' AS table_name, * FROM pairs
)
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND browse_timestamp IS NOT NULL
GROUP BY ALL
HAVING copies > 1
