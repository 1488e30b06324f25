SELECT day, user_id, strftime(min(shifted_ts), '%Y-%m-%dT%H:%M:%S') AS first_iso,
       strftime(max(shifted_ts), '%Y-%m-%dT%H:%M:%S') AS last_iso, count(*) AS n
FROM ({parsed_events}) AS e GROUP BY day, user_id
