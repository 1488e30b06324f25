WITH moves AS (
  SELECT content_id AS from_id, lead(content_id) OVER w AS to_id, lead(epoch_s) OVER w - epoch_s AS pause
  FROM ({parsed_events}) AS p
  WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, src_file, line_no)
),
pairs AS (SELECT from_id, to_id, count(*) AS n FROM moves WHERE pause <= 1800 GROUP BY from_id, to_id)
SELECT from_id, to_id, n, n / sum(n) OVER (PARTITION BY from_id) AS share,
       row_number() OVER (PARTITION BY from_id ORDER BY n DESC, to_id) AS rank
FROM pairs
