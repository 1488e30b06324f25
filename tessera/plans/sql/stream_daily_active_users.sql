SELECT day, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM ({parsed_events}) AS e GROUP BY day
