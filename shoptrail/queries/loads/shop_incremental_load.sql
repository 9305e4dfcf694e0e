WITH first_views AS (FROM page_views WHERE received_s < epoch(DATE '2025-05-26')),
first_purchases AS (FROM purchases WHERE received_s < epoch(DATE '2025-05-26')),
first_state AS (
    WITH page_views AS (FROM first_views), purchases AS (FROM first_purchases)
    SELECT * FROM ($definitions SELECT * FROM target_rows)
),
compared AS (
    SELECT table_name, bool_or(state = 'old') AS was_there, bool_or(state = 'new') AS is_there,
        count(DISTINCT (browse_timestamp, page, transaction_timestamp, "transaction")) AS versions
    FROM (SELECT 'old' AS state, * FROM first_state UNION ALL SELECT 'new', * FROM target_rows)
    GROUP BY table_name, user_id, session_id,
        if(table_name IN ('user_browsing', 'user_total_journey'), browse_timestamp, NULL),
        if(table_name IN ('user_transactions', 'user_total_journey'), transaction_timestamp, NULL)
)
SELECT table_name,
    count(*) FILTER (NOT was_there) AS inserted,
    count(*) FILTER (versions = 2) AS updated,
    count(*) FILTER (NOT is_there) AS deleted,
    count(*) FILTER (was_there AND is_there AND versions = 1) AS unchanged
FROM target_names LEFT JOIN compared USING (table_name)
GROUP BY ALL
