SELECT content_id, count(DISTINCT user_id) AS n_users, count(*) AS n_events, count(DISTINCT day) AS n_days
FROM ({parsed_events}) AS e GROUP BY content_id
