SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users, count(DISTINCT day) AS n_days
FROM ({parsed_events}) AS e GROUP BY 1
