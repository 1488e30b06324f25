WITH e AS (
  SELECT *, lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, src_file, line_no) AS prev
  FROM ({parsed_events}) AS p
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_s - prev > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY epoch_s, src_file, line_no ROWS UNBOUNDED PRECEDING) AS session_no
  FROM e
)
SELECT user_id, session_no::BIGINT AS session_no,
       strftime(min(shifted_ts), '%Y-%m-%dT%H:%M:%S') AS start_iso,
       strftime(max(shifted_ts), '%Y-%m-%dT%H:%M:%S') AS end_iso,
       count(*) AS n_events, count(DISTINCT content_id) AS n_items,
       (max(epoch_s) - min(epoch_s)) / 60.0 AS minutes
FROM s GROUP BY user_id, session_no
