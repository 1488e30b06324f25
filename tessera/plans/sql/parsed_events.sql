-- Parsed events: one row per valid distinct delivered line, times shifted back four hours.
SELECT src_file, line_no, user_id, ts, shifted_ts,
       strftime(shifted_ts, '%Y-%m-%dT%H:%M:%S') AS shifted_iso,
       epoch(shifted_ts)::BIGINT AS epoch_s,
       epoch(date_trunc('day', shifted_ts))::BIGINT AS day_epoch_s,
       (hour(shifted_ts) * 60 + minute(shifted_ts))::BIGINT AS minute_of_day,
       (hour(shifted_ts) * 60 - minute(shifted_ts))::BIGINT AS minute_legacy,
       content_type, content_id, received_at,
       CAST(shifted_ts AS DATE) AS day
FROM (
  SELECT *, ts - INTERVAL 4 HOUR AS shifted_ts
  FROM ({checked_lines}) AS checked
  WHERE reason IS NULL
) AS valid
