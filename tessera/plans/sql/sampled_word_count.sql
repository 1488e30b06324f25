SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n
FROM (
  SELECT word, count(*) AS n FROM ({word_occurrences}) AS w
  WHERE ('0x' || substr(md5(concat_ws(':', '42', work_id::VARCHAR, line_no::VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.5
  GROUP BY word
) AS c
