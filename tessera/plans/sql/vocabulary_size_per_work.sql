SELECT l.work_id, l.n_lines, l.n_blank, l.n_tokens, coalesce(v.n_words, 0)::BIGINT AS n_words
FROM (
  SELECT work_id, count(*) AS n_lines,
         count(*) FILTER (WHERE len(regexp_extract_all(line, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) = 0) AS n_blank,
         sum(len(regexp_extract_all(line, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')))::BIGINT AS n_tokens
  FROM book_lines GROUP BY work_id
) AS l
LEFT JOIN (SELECT work_id, count(DISTINCT word) AS n_words FROM ({word_occurrences}) AS w GROUP BY work_id) AS v
USING (work_id)
