SELECT work_id, line_no, pos, length(word)::BIGINT AS word_length, word
FROM ({word_occurrences}) AS w WHERE length(word) > 16
