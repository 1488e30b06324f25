WITH sized AS (
  SELECT e.src_file, e.line_no, e.user_id, u.n,
         CASE WHEN u.n < 20 THEN 1.0 WHEN u.n < 100 THEN 0.1 ELSE 0.01 END::DOUBLE AS rate
  FROM ({parsed_events}) AS e
  JOIN (SELECT user_id, count(*) AS n FROM ({parsed_events}) AS x GROUP BY user_id) AS u USING (user_id)
)
SELECT user_id, n, rate,
       count(*) FILTER (WHERE ('0x' || substr(md5(concat_ws(':', '42', src_file, line_no::VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < rate) AS n_sampled,
       count(*) FILTER (WHERE ('0x' || substr(md5(concat_ws(':', '42', src_file, line_no::VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < rate) / n AS ratio
FROM sized
GROUP BY user_id, n, rate
