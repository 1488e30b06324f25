SELECT word_length, n, CASE WHEN n < 20 THEN 1.0 WHEN n < 100 THEN 0.1 ELSE 0.01 END::DOUBLE AS fraction
FROM (SELECT length(word)::BIGINT AS word_length, count(*) AS n FROM ({word_occurrences}) AS w GROUP BY 1) AS c
