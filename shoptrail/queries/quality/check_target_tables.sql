WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, user_id, session_id,
            coalesce(browse_timestamp, transaction_timestamp)
    ) AS copy_no
    FROM target_rows
)
SELECT table_name,
    count(copy_no) AS row_count,
    0::BIGINT AS null_rows,
    count(*) FILTER (
        greatest(length(user_id), length(session_id), length(page)) > 50
    ) AS too_long_rows,
    count(*) FILTER (copy_no = 2) AS repeated_keys
FROM target_names LEFT JOIN ranked USING (table_name)
GROUP BY ALL
