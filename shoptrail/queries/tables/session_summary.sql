SELECT user_id, session_id,
    count(view_s) AS views,
    count(DISTINCT page) AS distinct_pages,
    count(purchase_s) AS purchases,
    min(browse_timestamp) AS first_time,
    arg_min(page, view_s) AS first_page,
    max(browse_timestamp) AS last_time,
    arg_max(page, view_s) AS last_page,
    min(transaction_timestamp) AS first_purchase_time
FROM (FROM clean_views UNION ALL BY NAME FROM clean_purchases)
GROUP BY ALL
