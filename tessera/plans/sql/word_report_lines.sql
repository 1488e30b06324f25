SELECT rank, word || repeat(' ', greatest(15 - length(word), 0)) || ' : ' || n::VARCHAR AS line
FROM ({sorted_word_count}) AS s
