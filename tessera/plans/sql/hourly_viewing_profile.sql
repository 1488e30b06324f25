SELECT h.hour, coalesce(c.n_events, 0)::BIGINT AS n_events, coalesce(c.n_users, 0)::BIGINT AS n_users,
       coalesce(c.n_days, 0)::BIGINT AS n_days
FROM (SELECT range AS hour FROM range(24)) AS h
LEFT JOIN (
  SELECT hour(shifted_ts)::BIGINT AS hour, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
         count(DISTINCT day) AS n_days
  FROM ({parsed_events}) AS e GROUP BY 1
) AS c USING (hour)
