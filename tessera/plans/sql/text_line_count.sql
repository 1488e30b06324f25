SELECT count(*) AS n_lines FROM book_lines
