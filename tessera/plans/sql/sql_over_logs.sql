SELECT content_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM ({parsed_events}) AS e
WHERE shifted_ts >= TIMESTAMP '2014-09-05 00:00:00'
GROUP BY content_type
