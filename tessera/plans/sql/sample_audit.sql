WITH kept AS (SELECT word_length, count(*) AS n_sampled FROM ({stratified_word_sample}) AS s GROUP BY 1)
SELECT f.word_length, f.n, coalesce(kept.n_sampled, 0)::BIGINT AS n_sampled, coalesce(kept.n_sampled, 0) / f.n AS ratio
FROM ({stratum_fractions}) AS f LEFT JOIN kept USING (word_length)
