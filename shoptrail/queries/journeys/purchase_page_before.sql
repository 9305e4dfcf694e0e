SELECT user_id, session_id, transaction_timestamp, "transaction", browse_timestamp, page,
    round(seconds / 60, 2) AS minutes
FROM pairs
WHERE seconds > 0
QUALIFY row_number() OVER (PARTITION BY user_id, session_id, purchase_s ORDER BY seconds) = 1
