SELECT src_file, line_no, any_value(line) AS line
FROM view_log_lines
WHERE ('0x' || substr(md5(concat_ws(':', '42', src_file, line_no::VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.001
GROUP BY src_file, line_no
