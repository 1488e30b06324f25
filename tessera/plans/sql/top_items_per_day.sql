SELECT day, rank, content_id, n, n_users FROM (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY n DESC, content_id) AS rank, content_id, n, n_users
  FROM (
    SELECT day, content_id, count(*) AS n, count(DISTINCT user_id) AS n_users
    FROM ({parsed_events}) AS e GROUP BY day, content_id
  ) AS c
) AS r WHERE rank <= 10
