SELECT row_number() OVER (ORDER BY user_id, session_id, view_s, purchase_s) AS row_no,
    * EXCLUDE (view_s, purchase_s, seconds)
FROM pairs
