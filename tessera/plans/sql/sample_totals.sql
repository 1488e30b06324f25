SELECT coalesce(sum(n), 0)::BIGINT AS n, coalesce(sum(n_sampled), 0)::BIGINT AS n_sampled,
       CASE WHEN coalesce(sum(n), 0) = 0 THEN NULL ELSE sum(n_sampled) / sum(n) END AS ratio
FROM ({sample_audit}) AS a
