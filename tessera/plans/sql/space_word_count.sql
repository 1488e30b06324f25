SELECT word, count(*) AS n FROM ({space_tokens}) AS t GROUP BY word
