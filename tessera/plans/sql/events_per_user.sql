SELECT user_id, count(*) AS n FROM ({parsed_events}) AS e GROUP BY user_id
