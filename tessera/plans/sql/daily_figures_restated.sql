WITH e AS MATERIALIZED (SELECT day, user_id, content_id, coalesce(received_at::DATE, ts::DATE) AS known_on FROM ({parsed_events}) AS p),
d AS (SELECT DISTINCT day, known_on FROM e)
SELECT d.day, d.known_on, count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT content_id) AS n_items,
       count(*) / (SELECT count(*) FROM e AS a WHERE a.day = d.day) AS complete
FROM d JOIN e ON e.day = d.day AND e.known_on <= d.known_on GROUP BY d.day, d.known_on
