SELECT min(shifted_ts) AS first_ts, max(shifted_ts) AS last_ts,
       epoch(min(shifted_ts))::BIGINT AS first_epoch_s, epoch(max(shifted_ts))::BIGINT AS last_epoch_s,
       strftime(min(shifted_ts), '%Y-%m-%dT%H:%M:%S') AS first_iso,
       strftime(max(shifted_ts), '%Y-%m-%dT%H:%M:%S') AS last_iso
FROM ({parsed_events}) AS e
