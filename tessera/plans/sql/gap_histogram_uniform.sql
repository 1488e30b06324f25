WITH g AS ({event_gaps}),
b AS (
  SELECT min(gap_minutes) AS lo, max(gap_minutes) AS hi,
         CASE WHEN min(gap_minutes) = max(gap_minutes) THEN 1 ELSE 40 END AS k
  FROM g HAVING count(*) > 0
),
w AS (SELECT lo, hi, k, (hi - lo) / k AS w FROM b),
idx AS (
  SELECT (CASE WHEN w.w = 0 THEN 0 ELSE least(floor((g.gap_minutes - w.lo) / w.w), w.k - 1) END)::BIGINT AS bucket
  FROM g CROSS JOIN w
),
buckets AS (
  SELECT r.range AS bucket, w.lo + r.range * w.w AS lo,
         CASE WHEN r.range = w.k - 1 THEN w.hi ELSE w.lo + (r.range + 1) * w.w END AS hi
  FROM w CROSS JOIN range(40) AS r WHERE r.range < w.k
)
SELECT buckets.bucket, buckets.lo, buckets.hi, coalesce(c.n, 0)::BIGINT AS n
FROM buckets LEFT JOIN (SELECT bucket, count(*) AS n FROM idx GROUP BY bucket) AS c USING (bucket)
