SELECT "column", count(value) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null, avg(value) AS mean,
       CASE WHEN count(value) = 1 THEN 0.0 ELSE var_samp(value) END AS variance,
       min(value) AS min, max(value) AS max, count(*) FILTER (WHERE value <> 0) AS n_nonzero
FROM (
  SELECT 'age' AS "column", age::DOUBLE AS value FROM passengers
  UNION ALL SELECT 'fare', fare::DOUBLE FROM passengers
  UNION ALL SELECT 'sibsp', sibsp::DOUBLE FROM passengers
  UNION ALL SELECT 'parch', parch::DOUBLE FROM passengers
) AS v GROUP BY "column"
