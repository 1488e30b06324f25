SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n DESC, content_id) AS rank, content_id, n
  FROM (SELECT content_id, count(*) AS n FROM ({parsed_events}) AS e GROUP BY content_id) AS c
) AS r WHERE rank <= 100
