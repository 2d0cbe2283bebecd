-- One row per occurrence of a term in a message and bucket of that term.
WITH texts AS (
    SELECT message_id, regexp_extract_all(lower(text), '[\p{L}\p{Nd}''-]+') AS words FROM messages
), places AS (
    SELECT message_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT message_id, n_words,
        string_agg(word, ' ') OVER (
            PARTITION BY message_id, n_words ORDER BY place ROWS BETWEEN CURRENT ROW AND n_words - 1 FOLLOWING
        ) AS term
    FROM places, (SELECT DISTINCT n_words FROM {{lexicon_terms}})
)
SELECT message_id, bucket, term FROM phrases JOIN {{lexicon_terms}} USING (term, n_words)
