SELECT user_id, shifted_iso, epoch_s, day_epoch_s, minute_legacy, content_type, content_id
FROM ({parsed_events}) AS e
