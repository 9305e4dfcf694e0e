SELECT p.* EXCLUDE (purchase_s), v.session_id AS matched_session_id, browse_timestamp, page
FROM (FROM clean_purchases ANTI JOIN clean_views USING (user_id, session_id)) p
LEFT JOIN clean_views v ON v.user_id = p.user_id AND purchase_s - view_s BETWEEN 1 AND 86399
QUALIFY row_number() OVER (
    PARTITION BY p.user_id, p.session_id, purchase_s ORDER BY view_s DESC, v.session_id
) = 1
