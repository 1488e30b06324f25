-- Single-space tokens of lines trimmed of U+0000-U+0020 at both ends.
SELECT unnest(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ')) AS word
FROM book_lines
