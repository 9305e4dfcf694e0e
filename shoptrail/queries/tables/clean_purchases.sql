SELECT * EXCLUDE (purchase_s) FROM clean_purchases
