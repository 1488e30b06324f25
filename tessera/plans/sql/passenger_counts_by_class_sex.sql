SELECT pclass, sex, count(*) AS n, count(survived) AS n_labelled,
       count(*) FILTER (WHERE survived = 1) AS n_survived,
       CASE WHEN count(survived) = 0 THEN NULL ELSE count(*) FILTER (WHERE survived = 1) / count(survived) END AS survival_rate
FROM passengers GROUP BY pclass, sex
