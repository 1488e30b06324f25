SELECT * FROM ({sorted_word_count}) AS s WHERE rank <= 100
