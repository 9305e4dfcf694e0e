SELECT table_name,
    count(user_id) AS row_count,
    count(DISTINCT (user_id, session_id)) FILTER (user_id IS NOT NULL) AS sessions,
    count(DISTINCT user_id) AS users,
    count(DISTINCT coalesce(browse_timestamp, transaction_timestamp)::DATE) AS days
FROM target_names LEFT JOIN target_rows USING (table_name)
GROUP BY ALL
