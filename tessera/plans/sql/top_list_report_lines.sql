SELECT 'users' AS list, rank, printf('%8d : %s', n, user_id) AS line FROM ({top_users}) AS u
UNION ALL
SELECT 'items' AS list, rank, printf('%8d : %s', n, content_id) AS line FROM ({top_items}) AS i
