WITH edges AS (
  SELECT unnest([0, 0.5, 1, 2, 3, 4, 5, 10, 15, 20, 25, 30, 60, 120, 1440, 2880, 4320, 5760,
                 7200, 8640, 10080, 11520, 12960]::DOUBLE[]) AS e,
         generate_subscripts([0, 0.5, 1, 2, 3, 4, 5, 10, 15, 20, 25, 30, 60, 120, 1440, 2880, 4320,
                              5760, 7200, 8640, 10080, 11520, 12960], 1) - 1 AS i
),
buckets AS (
  SELECT a.i::BIGINT AS bucket, a.e AS lo, b.e AS hi FROM edges AS a JOIN edges AS b ON b.i = a.i + 1
),
g AS (SELECT gap_minutes AS x FROM ({event_gaps}) AS g WHERE gap_minutes >= 0 AND gap_minutes <= 12960)
SELECT bucket, lo, hi,
       (SELECT count(*) FROM g WHERE g.x >= buckets.lo AND (g.x < buckets.hi OR (buckets.bucket = 21 AND g.x <= buckets.hi)))::BIGINT AS n
FROM buckets
