WITH h AS ({gap_histograms}),
lab AS (
  SELECT kind, bucket, n,
         floor(lo * 60)::BIGINT AS lo_s, floor(hi * 60)::BIGINT AS hi_s
  FROM h
),
fmt AS (
  SELECT kind, bucket, n,
         CASE WHEN lo_s // 86400 = 1 THEN '1 day, ' WHEN lo_s // 86400 <> 0 THEN (lo_s // 86400)::VARCHAR || ' days, ' ELSE '' END
           || printf('%d:%02d:%02d', (lo_s % 86400) // 3600, (lo_s % 3600) // 60, lo_s % 60) AS lo_label,
         CASE WHEN hi_s // 86400 = 1 THEN '1 day, ' WHEN hi_s // 86400 <> 0 THEN (hi_s // 86400)::VARCHAR || ' days, ' ELSE '' END
           || printf('%d:%02d:%02d', (hi_s % 86400) // 3600, (hi_s % 3600) // 60, hi_s % 60) AS hi_label
  FROM lab
)
SELECT kind, bucket, printf('[%-20s, %-20s) : %10d', lo_label, hi_label, n) AS line FROM fmt
