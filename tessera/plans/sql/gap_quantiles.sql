WITH g AS (SELECT gap_minutes AS x FROM ({event_gaps}) AS g),
v AS (SELECT x, count(*) AS c FROM g GROUP BY x),
cum AS (SELECT x, sum(c) OVER (ORDER BY x ROWS UNBOUNDED PRECEDING) AS cum FROM v),
n AS (SELECT count(*) AS n FROM g HAVING count(*) > 0),
p AS (SELECT unnest([0.5, 0.9, 0.99]::DOUBLE[]) AS p)
SELECT p.p, min(cum.x) AS value
FROM p CROSS JOIN n JOIN cum ON cum.cum >= greatest(ceil(p.p::DECIMAL(12, 9) * n.n), 1)
GROUP BY p.p
