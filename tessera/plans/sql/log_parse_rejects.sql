SELECT src_file, line_no, line, reason
FROM ({checked_lines}) AS c
WHERE reason IS NOT NULL
