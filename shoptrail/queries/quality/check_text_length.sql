WITH texts AS (
    SELECT 'page_views' AS table_name, unnest(['user_id', 'session_id', 'page']) AS column_name,
        unnest([user_id, session_id, page]) AS text_value
    FROM clean_views
    UNION ALL
    SELECT 'purchases', unnest(['user_id', 'session_id', 'txn_type']),
        unnest([user_id, session_id, "transaction"])
    FROM clean_purchases
    UNION ALL
    SELECT 'stored_browsing', unnest(['user_id', 'session_id', 'page']),
        unnest([user_id, session_id, page])
    FROM stored_rows
)
SELECT *, length(text_value)::INT AS char_count, count(*) AS row_count
FROM texts
WHERE length(text_value) > 50
GROUP BY ALL
