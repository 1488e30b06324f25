SELECT day, content_type, n_events, n_users, n_events / sum(n_events) OVER (PARTITION BY day) AS share
FROM (
  SELECT day, content_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users
  FROM ({parsed_events}) AS e GROUP BY day, content_type
) AS c
