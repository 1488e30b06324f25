SELECT content_id, day, n_events, n_users, n_events / sum(n_events) OVER (PARTITION BY day) AS share
FROM (
  SELECT content_id, day, count(*) AS n_events, count(DISTINCT user_id) AS n_users
  FROM ({parsed_events}) AS e GROUP BY content_id, day
) AS c
