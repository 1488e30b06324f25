SELECT user_id, strftime(min(shifted_ts), '%Y-%m-%dT%H:%M:%S') AS first_iso, count(*) AS n
FROM ({parsed_events}) AS e
WHERE shifted_ts >= TIMESTAMP '2014-09-05 00:00:00' AND shifted_ts < TIMESTAMP '2014-09-06 00:00:00'
GROUP BY user_id
