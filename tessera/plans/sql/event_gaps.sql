SELECT user_id, epoch_s, gap_minutes FROM ({event_gaps}) AS g
