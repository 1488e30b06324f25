SELECT l.src_file, r.n_rows, l.n_lines, l.n_valid, l.n_lines - l.n_valid AS n_rejected
FROM (
  SELECT src_file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid
  FROM ({checked_lines}) AS c
  GROUP BY src_file
) AS l
JOIN (SELECT src_file, count(*) AS n_rows FROM view_log_lines GROUP BY src_file) AS r USING (src_file)
