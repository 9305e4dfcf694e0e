SELECT * EXCLUDE (view_s) FROM clean_views
