SELECT src_file, line_no, user_id, shifted_iso, epoch_s, content_type, content_id
FROM ({parsed_events}) AS e
WHERE ('0x' || substr(md5(concat_ws(':', '42', src_file, line_no::VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.001
