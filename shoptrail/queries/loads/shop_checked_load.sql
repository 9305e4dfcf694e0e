WITH measured AS (
    SELECT *, greatest(length(user_id), length(session_id), length(page)) > 50 AS is_long
    FROM target_rows
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, is_long, user_id, session_id,
            coalesce(browse_timestamp, transaction_timestamp)
        ORDER BY transaction_timestamp
    ) AS copy_no
    FROM measured
)
SELECT table_name,
    count(*) FILTER (NOT is_long AND copy_no = 1) AS stored,
    count(*) FILTER (is_long) AS too_long,
    count(*) FILTER (NOT is_long AND copy_no > 1) AS duplicate_key
FROM target_names LEFT JOIN ranked USING (table_name)
GROUP BY ALL
