WITH lines AS (SELECT DISTINCT src_file, line_no FROM view_log_lines),
brought AS (
  SELECT l.src_file, l.line_no, b.batch_id, epoch_us(b.delivered_at) AS arrived,
         row_number() OVER (PARTITION BY l.src_file, l.line_no ORDER BY b.delivered_at NULLS LAST, b.batch_id) AS nth,
         min(epoch_us(b.delivered_at)) OVER (PARTITION BY l.src_file, l.line_no) AS first_at
  FROM lines AS l JOIN delivery_batches AS b
    ON l.src_file = b.src_file AND l.line_no BETWEEN b.first_line AND b.last_line
),
copies AS (
  SELECT src_file, count(DISTINCT line_no) AS n_copied, count(*) AS n_copies,
         count(*) FILTER (WHERE arrived IS NULL) AS n_unknown,
         avg((arrived - first_at) / 1e6) AS mean_late_s, max((arrived - first_at) / 1e6) AS max_late_s
  FROM brought WHERE nth > 1 GROUP BY src_file
)
SELECT f.src_file, f.n_lines, coalesce(c.n_copied, 0) AS n_copied, coalesce(c.n_copies, 0) AS n_copies,
       coalesce(c.n_unknown, 0) AS n_unknown, c.mean_late_s, c.max_late_s
FROM (SELECT src_file, count(*) AS n_lines FROM lines GROUP BY src_file) AS f LEFT JOIN copies AS c USING (src_file)
