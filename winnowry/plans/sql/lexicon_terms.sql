-- The lexicon's terms as lower-cased words joined by spaces.
SELECT DISTINCT bucket, array_to_string(words, ' ') AS term, len(words) AS n_words
FROM (SELECT bucket, regexp_extract_all(lower(term), '[\p{L}\p{Nd}''-]+') AS words FROM {{build_lexicon}})
WHERE len(words) > 0
