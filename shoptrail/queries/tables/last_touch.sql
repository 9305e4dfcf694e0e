SELECT * EXCLUDE (view_s, purchase_s, seconds) FROM last_touches
