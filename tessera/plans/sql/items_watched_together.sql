WITH w AS MATERIALIZED (SELECT DISTINCT user_id, content_id FROM ({parsed_events}) AS e),
u AS (SELECT count(DISTINCT user_id) AS users FROM w),
c AS (SELECT content_id, count(*) AS n FROM w GROUP BY content_id),
b AS (SELECT x.content_id AS item_a, y.content_id AS item_b, count(*) AS n_both
      FROM w AS x JOIN w AS y ON x.user_id = y.user_id AND x.content_id < y.content_id GROUP BY ALL)
SELECT item_a, item_b, n_both, ca.n AS n_a, cb.n AS n_b, n_both * users / (ca.n * cb.n) AS lift
FROM b JOIN c AS ca ON ca.content_id = item_a JOIN c AS cb ON cb.content_id = item_b, u
WHERE 100 * n_both >= users
