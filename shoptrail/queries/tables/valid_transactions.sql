SELECT * EXCLUDE (purchase_s) FROM clean_purchases SEMI JOIN conversions USING (user_id, session_id)
