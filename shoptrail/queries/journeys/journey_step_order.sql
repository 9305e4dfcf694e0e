SELECT user_id, session_id, transaction_timestamp, browse_timestamp, page,
    (rank() OVER journey)::INT AS b_order,
    lag(browse_timestamp) OVER journey AS previous_timestamp,
    date_part('minute', browse_timestamp - previous_timestamp)::INT AS gap_minute_field
FROM pairs
WINDOW journey AS (PARTITION BY user_id, session_id, purchase_s ORDER BY view_s)
