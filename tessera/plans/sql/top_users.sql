SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n DESC, user_id) AS rank, user_id, n
  FROM (SELECT user_id, count(*) AS n FROM ({parsed_events}) AS e GROUP BY user_id) AS c
) AS r WHERE rank <= 100
