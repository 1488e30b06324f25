-- Distinct delivered lines with their fields, parsed time and rejection reason (NULL if valid).
SELECT src_file, line_no, line, received_at,
       f[1] AS user_id, f[5] AS content_type, f[6] AS content_id, ts,
       CASE WHEN c = '' THEN 'blank'
            WHEN len(f) < 6 THEN 'too_few_fields'
            WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
FROM (
  SELECT *,
         CASE WHEN len(f) >= 6
               AND regexp_full_match(f[2], '\d{1,2}/[A-Za-z]{3}/\d{4}')
               AND regexp_full_match(f[3], '\d{1,2}:\d{1,2}:\d{1,2}')
              THEN try_strptime(f[2] || ' ' || f[3], '%d/%b/%Y %H:%M:%S') END AS ts
  FROM (
    SELECT *, string_split(c, '|') AS f
    FROM (
      SELECT src_file, line_no, any_value(line) AS line, any_value(received_at) AS received_at,
             regexp_replace(any_value(line), '\r\z', '') AS c
      FROM view_log_lines
      GROUP BY src_file, line_no
    ) AS distinct_lines
  ) AS split_lines
) AS timed
