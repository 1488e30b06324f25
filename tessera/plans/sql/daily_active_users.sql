SELECT day, count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT content_id) AS n_items
FROM ({parsed_events}) AS e GROUP BY day
