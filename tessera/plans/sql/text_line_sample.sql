SELECT work_id, line_no, line FROM book_lines
WHERE ('0x' || substr(md5(concat_ws(':', '42', work_id::VARCHAR, line_no::VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.5
