WITH occ AS (SELECT *, length(word)::BIGINT AS word_length FROM ({word_occurrences}) AS w),
f AS ({stratum_fractions})
SELECT occ.work_id, occ.line_no, occ.pos, occ.word, occ.word_length
FROM occ JOIN f USING (word_length)
WHERE ('0x' || substr(md5(concat_ws(':', '42', occ.work_id::VARCHAR, occ.line_no::VARCHAR, occ.pos::VARCHAR)), 1, 8))::BIGINT
      / 4294967296.0 < f.fraction
