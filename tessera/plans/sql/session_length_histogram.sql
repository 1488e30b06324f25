WITH s AS (SELECT minutes, n_events FROM ({viewing_sessions}) AS v),
starts AS (
  SELECT unnest([0, 0.5, 1, 2, 3, 4, 5, 10, 15, 20, 25, 30, 60, 120, 1440, 2880, 4320, 5760, 7200, 8640, 10080,
                 11520]::DOUBLE[]) AS lo
),
buckets AS (SELECT row_number() OVER (ORDER BY lo) - 1 AS bucket, lo, lead(lo) OVER (ORDER BY lo) AS hi FROM starts)
SELECT 'minutes' AS measure, bucket, lo, hi,
       (SELECT count(*) FROM s WHERE s.minutes >= b.lo AND (b.hi IS NULL OR s.minutes < b.hi)) AS n
FROM buckets AS b
UNION ALL
SELECT 'events', n_events, n_events::DOUBLE, n_events::DOUBLE, count(*) FROM s GROUP BY n_events
