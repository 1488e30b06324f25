SELECT m.minute_of_day, ((m.minute_of_day // 60) * 60 - m.minute_of_day % 60)::BIGINT AS minute_legacy,
       coalesce(c.n_events, 0)::BIGINT AS n_events, coalesce(c.n_users, 0)::BIGINT AS n_users
FROM (SELECT range AS minute_of_day FROM range(1440)) AS m
LEFT JOIN (
  SELECT minute_of_day, count(*) AS n_events, count(DISTINCT user_id) AS n_users
  FROM ({parsed_events}) AS e GROUP BY minute_of_day
) AS c USING (minute_of_day)
