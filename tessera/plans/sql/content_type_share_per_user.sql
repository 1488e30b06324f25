SELECT user_id, count(*) AS n_events,
       count(*) FILTER (WHERE content_type = 'L') AS n_live,
       count(*) FILTER (WHERE content_type = 'V') AS n_vod,
       count(*) FILTER (WHERE content_type = 'L') / count(*) AS live_share
FROM ({parsed_events}) AS e GROUP BY user_id
