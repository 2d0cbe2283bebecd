SELECT bucket, term, count(message_id) AS n_matches, count(DISTINCT message_id) AS n_messages
FROM {{lexicon_terms}} LEFT JOIN {{term_matches}} USING (bucket, term)
GROUP BY ALL
