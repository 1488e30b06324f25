SELECT word_length, n, n / sum(n) OVER () AS share
FROM (SELECT length(word)::BIGINT AS word_length, count(*) AS n FROM ({word_occurrences}) AS w GROUP BY 1) AS c
