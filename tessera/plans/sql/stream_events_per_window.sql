SELECT time_bucket(INTERVAL 10 MINUTE, shifted_ts) AS window_start, content_type,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM ({parsed_events}) AS e GROUP BY 1, 2
