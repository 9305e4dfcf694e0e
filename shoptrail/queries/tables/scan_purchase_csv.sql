SELECT user_id, session_id, epoch_s, payload AS txn_type FROM csv_records WHERE feed = 'purchases'
