-- Gaps in minutes between each user's consecutive events, ordered by epoch seconds.
SELECT user_id, epoch_s, (epoch_s - prev) / 60.0 AS gap_minutes
FROM (
  SELECT user_id, epoch_s,
         lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, src_file, line_no) AS prev
  FROM ({parsed_events}) AS e
) AS lagged
WHERE prev IS NOT NULL
