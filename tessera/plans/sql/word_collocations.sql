WITH pairs AS (
  SELECT word AS first, lead(word) OVER (PARTITION BY work_id ORDER BY line_no, pos) AS second
  FROM ({word_occurrences}) AS w WHERE word <> ''
),
counts AS (SELECT first, second, count(*) AS n FROM pairs WHERE second IS NOT NULL GROUP BY first, second),
sums AS (
  SELECT *, sum(n) OVER (PARTITION BY first)::BIGINT AS n_first, sum(n) OVER (PARTITION BY second)::BIGINT AS n_second,
         sum(n) OVER () AS total
  FROM counts
)
SELECT first, second, n, n_first, n_second, n::DOUBLE * total / (n_first::DOUBLE * n_second) AS lift FROM sums
