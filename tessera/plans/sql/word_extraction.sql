SELECT work_id, line_no, pos, word FROM ({word_occurrences}) AS w
