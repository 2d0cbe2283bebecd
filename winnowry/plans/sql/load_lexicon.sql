SELECT line_id, split_part(line, chr(9), 1) AS term, try_cast(split_part(line, chr(9), 2) AS INT) AS score
FROM lexicon_lines
WHERE term <> '' AND score IS NOT NULL AND regexp_full_match(split_part(line, chr(9), 2), ' *[+-]?\d+ *')
