SELECT content_id, count(*) AS n,
       count(*) FILTER (WHERE content_type = 'L') AS n_live,
       count(*) FILTER (WHERE content_type = 'V') AS n_vod
FROM ({parsed_events}) AS e GROUP BY content_id
