WITH page_views AS (
    SELECT *, payload AS page, 0 AS received_s FROM csv_records WHERE feed = 'views'
),
purchases AS (
    SELECT *, payload AS txn_type, 0 AS received_s FROM csv_records WHERE feed = 'purchases'
)
SELECT * FROM ($definitions SELECT * FROM target_rows)
