WITH activity AS (
    SELECT user_id, count(DISTINCT session_id) AS sessions,
        count(view_s) AS views, count(purchase_s) AS purchases
    FROM (FROM clean_views UNION ALL BY NAME FROM clean_purchases)
    GROUP BY ALL
),
favourites AS (
    SELECT user_id, page AS top_page
    FROM clean_views
    GROUP BY user_id, page
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, page) = 1
),
speeds AS (
    SELECT user_id, avg(seconds / 60) AS avg_minutes_to_purchase FROM conversions GROUP BY ALL
),
gaps AS (
    SELECT user_id, purchase_s - lag(purchase_s) OVER (
        PARTITION BY user_id ORDER BY purchase_s
    ) AS gap_s
    FROM clean_purchases
),
rhythms AS (SELECT user_id, avg(gap_s) / 86400 AS avg_days_between_purchases FROM gaps GROUP BY ALL)
SELECT *
FROM activity
LEFT JOIN favourites USING (user_id)
LEFT JOIN speeds USING (user_id)
LEFT JOIN rhythms USING (user_id)
