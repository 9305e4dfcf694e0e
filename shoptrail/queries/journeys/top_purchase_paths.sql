WITH last_views AS (
    SELECT * FROM pairs
    WHERE seconds > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id, purchase_s ORDER BY seconds) <= 3
),
paths AS (
    SELECT "transaction", string_agg(page, '>' ORDER BY view_s) AS path
    FROM last_views
    GROUP BY user_id, session_id, purchase_s, "transaction"
)
SELECT "transaction",
    (row_number() OVER (PARTITION BY "transaction" ORDER BY count(*) DESC, path))::INT AS path_rank,
    path,
    count(*) AS purchases
FROM paths
GROUP BY "transaction", path
QUALIFY path_rank <= 20
