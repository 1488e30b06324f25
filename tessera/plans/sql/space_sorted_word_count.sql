SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n FROM ({space_clean_word_count}) AS c
