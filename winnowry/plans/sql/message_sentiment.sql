WITH counts AS (
    SELECT message_id,
        count(*) FILTER (bucket = 'very_negative') AS n_very_negative,
        count(*) FILTER (bucket = 'negative') AS n_negative,
        count(*) FILTER (bucket = 'positive') AS n_positive,
        count(*) FILTER (bucket = 'very_positive') AS n_very_positive
    FROM messages LEFT JOIN {{term_matches}} USING (message_id)
    GROUP BY message_id
)
SELECT message_id, coalesce(len(regexp_extract_all(lower(text), '[\p{L}\p{Nd}''-]+')), 0) AS n_words,
    n_very_negative, n_negative, n_positive, n_very_positive,
    n_positive + n_very_positive - n_negative - n_very_negative AS balance
FROM messages JOIN counts USING (message_id)
