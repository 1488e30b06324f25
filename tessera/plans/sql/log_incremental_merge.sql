SELECT src_file, line_no, user_id, ts, shifted_ts, shifted_iso, epoch_s, day_epoch_s,
       minute_of_day, minute_legacy, content_type, content_id
FROM ({parsed_events}) AS e
