SELECT day, count(*) AS n_active, count(*) FILTER (WHERE day = first_day) AS n_new,
       count(*) - count(*) FILTER (WHERE day = first_day) AS n_returning
FROM (
  SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
  FROM (SELECT DISTINCT user_id, day FROM ({parsed_events}) AS e) AS ud
) AS f GROUP BY day
