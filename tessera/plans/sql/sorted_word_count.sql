SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM ({word_occurrences}) AS w GROUP BY word) AS c
