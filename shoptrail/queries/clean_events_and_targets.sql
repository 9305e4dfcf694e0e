-- Definitions that precede every statement in this package. They spell the rules out in the most
-- literal way (join all rows, then rank them), which the Spark code avoids.
WITH raw_events AS (
    SELECT *,
        CASE feed
            WHEN 'purchases' THEN payload IN ('A', 'B')
            ELSE regexp_matches(payload, '^PAGE0*([1-9]|10)(\.[0-9]*)?[\x00-\x20]*(PAGE.*)?$')
        END AS good_payload,
        regexp_matches(user_id, '^U[0-9]') AS good_user,
        regexp_matches(session_id, '^S[0-9]') AS good_session,
        user_id IS NOT NULL AND session_id IS NOT NULL
            AND epoch_s IS NOT NULL AND payload IS NOT NULL AS complete
    FROM (
        SELECT 'page_views' AS feed, upper(user_id) AS user_id, upper(session_id) AS session_id,
            epoch_s, upper(page) AS payload, received_s
        FROM page_views
        UNION ALL
        SELECT 'purchases', upper(user_id), upper(session_id), epoch_s, upper(txn_type), received_s
        FROM purchases
    )
),
judged_events AS (
    SELECT *,
        CASE
            WHEN NOT complete THEN 'null_field'
            WHEN row_number() OVER (
                PARTITION BY feed, user_id, session_id, epoch_s, complete ORDER BY payload
            ) > 1 THEN 'duplicate'
            WHEN NOT good_payload THEN 'bad_payload'
            WHEN NOT good_user THEN 'bad_user'
            WHEN NOT good_session THEN 'bad_session'
        END AS reason
    FROM raw_events
),
valid_events AS (
    SELECT *, received_s::HUGEINT - epoch_s BETWEEN 0 AND 86400 AS on_time
    FROM raw_events
    WHERE complete AND good_payload AND good_user AND good_session
),
clean_views AS (
    SELECT user_id, session_id, make_timestamp(epoch_s * 1000000) AS browse_timestamp,
        payload AS page, epoch_s AS view_s
    FROM judged_events
    WHERE feed = 'page_views' AND reason IS NULL
),
clean_purchases AS (
    SELECT user_id, session_id, make_timestamp(epoch_s * 1000000) AS transaction_timestamp,
        payload AS "transaction", epoch_s AS purchase_s
    FROM judged_events
    WHERE feed = 'purchases' AND reason IS NULL
),
stored_rows AS (
    SELECT user_id, session_id, make_timestamp(epoch_us(browse_timestamp)) AS browse_timestamp, page
    FROM stored_browsing
),
ordered_views AS (
    SELECT *, row_number() OVER session AS position,
        lead(page) OVER session AS next_page, lead(view_s) OVER session - view_s AS dwell_s
    FROM clean_views
    WINDOW session AS (PARTITION BY user_id, session_id ORDER BY view_s)
),
pairs AS (
    SELECT *, purchase_s - view_s AS seconds
    FROM clean_views JOIN clean_purchases USING (user_id, session_id)
),
first_touches AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, session_id) AS steps FROM pairs
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY view_s, purchase_s) = 1
),
last_touches AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY -view_s, purchase_s) = 1
),
conversions AS (SELECT * FROM first_touches WHERE seconds BETWEEN 1 AND 86399),
endings AS (SELECT * FROM last_touches WHERE seconds BETWEEN 1 AND 86399),
outlines AS (
    SELECT user_id, session_id AS sess, f.browse_timestamp AS start_time,
        f.transaction_timestamp AS end_time, f.page AS start_page, e.page AS end_page,
        trunc(f.seconds / 60) AS diff_time_min, steps
    FROM first_touches f LEFT JOIN endings e USING (user_id, session_id)
),
journeys AS (SELECT * FROM outlines WHERE end_page IS NOT NULL),
target_names AS (
    SELECT unnest([
        'user_browsing', 'user_total_journey', 'user_journey_to_buy_visited',
        'time_spend_per_ses', 'user_transactions', 'end_transactions'
    ]) AS table_name
),
target_rows AS (
    SELECT table_name, user_id, session_id, browse_timestamp, page,
        transaction_timestamp, "transaction", minutes
    FROM (
        SELECT 'user_browsing' AS table_name, * FROM clean_views
        UNION ALL BY NAME
        SELECT 'user_total_journey' AS table_name, * FROM pairs
        UNION ALL BY NAME
        SELECT 'user_journey_to_buy_visited' AS table_name, * FROM first_touches
        UNION ALL BY NAME
        SELECT 'time_spend_per_ses' AS table_name, *, round(seconds / 60, 2) AS minutes
        FROM conversions
        UNION ALL BY NAME
        SELECT 'user_transactions' AS table_name, *
        FROM clean_purchases ANTI JOIN conversions USING (user_id, session_id)
        UNION ALL BY NAME
        SELECT 'end_transactions' AS table_name, *, round(seconds / 60, 2) AS minutes FROM endings
    )
),
constrained_rows AS (
    SELECT * FROM target_rows
    WHERE greatest(length(user_id), length(session_id), length(page)) <= 50
    QUALIFY row_number() OVER (
        PARTITION BY table_name, user_id, session_id,
            coalesce(browse_timestamp, transaction_timestamp)
        ORDER BY transaction_timestamp
    ) = 1
),
csv_lines AS (
    SELECT *, trim(line_text) = '' AS blank
    FROM (
        SELECT 'views' AS feed, * FROM view_csv_lines
        UNION ALL
        SELECT 'purchases', * FROM purchase_csv_lines
    )
),
csv_records AS (
    SELECT feed, file_name, fields, fields[1] AS user_id, fields[2] AS session_id,
        CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+')
            THEN try_cast(fields[3] AS BIGINT) END AS epoch_s,
        fields[4] AS payload
    FROM (
        SELECT feed, file_name, [
            nullif(trim(field, '"'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)
        ] AS fields
        FROM csv_lines
        WHERE NOT blank
        QUALIFY row_number() OVER (PARTITION BY feed, file_name ORDER BY line_no) > 1
    )
)
