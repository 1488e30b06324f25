SELECT day, count(*) AS n_events,
       count(*) FILTER (WHERE received_at IS NULL) AS n_unknown,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) >= 3600000000) AS n_late_1h,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) >= 86400000000) AS n_late_1d,
       floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000000)::BIGINT AS max_delay_s
FROM ({parsed_events}) AS e GROUP BY day
