SELECT word, count(*) AS n FROM ({word_occurrences}) AS w GROUP BY word
