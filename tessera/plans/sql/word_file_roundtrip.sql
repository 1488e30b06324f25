SELECT word FROM ({word_occurrences}) AS w
