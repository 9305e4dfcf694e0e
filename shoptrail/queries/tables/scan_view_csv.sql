SELECT user_id, session_id, epoch_s, payload AS page FROM csv_records WHERE feed = 'views'
