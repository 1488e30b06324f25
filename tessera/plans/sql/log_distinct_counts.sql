SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT content_id) AS n_items,
       count(DISTINCT (user_id, content_id)) AS n_pairs
FROM ({parsed_events}) AS e
