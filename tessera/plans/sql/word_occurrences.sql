-- Cleaned word occurrences: white-space tokens with the 32 punctuation characters deleted.
SELECT work_id, line_no, (generate_subscripts(toks, 1) - 1)::BIGINT AS pos,
       translate(unnest(toks), '!"#%''()*+,-./:;<=>?@[\]^_`{|}~¡¿', '') AS word
FROM (
  SELECT work_id, line_no, regexp_extract_all(line, '[^\t-\r\x1c-\x1f\x85\p{Z}]+') AS toks
  FROM book_lines
) AS t
