WITH ud AS (
  SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort_day
  FROM (SELECT DISTINCT user_id, day FROM ({parsed_events}) AS e) AS d
), active AS (
  SELECT cohort_day, (day - cohort_day)::INTEGER AS day_offset, count(*) AS n_users
  FROM ud GROUP BY 1, 2
)
SELECT cohort_day, day_offset, n_users,
       max(n_users) FILTER (WHERE day_offset = 0) OVER (PARTITION BY cohort_day) AS cohort_size,
       n_users / max(n_users) FILTER (WHERE day_offset = 0) OVER (PARTITION BY cohort_day) AS retention
FROM active
