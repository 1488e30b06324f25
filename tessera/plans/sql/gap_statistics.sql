SELECT count(gap_minutes) AS n, avg(gap_minutes) AS mean,
       CASE WHEN count(gap_minutes) = 1 THEN 0.0 ELSE var_samp(gap_minutes) END AS variance,
       min(gap_minutes) AS min, max(gap_minutes) AS max,
       count(*) FILTER (WHERE gap_minutes <> 0) AS n_nonzero
FROM ({event_gaps}) AS g
