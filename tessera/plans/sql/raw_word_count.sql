SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM book_lines) AS t
GROUP BY word
