WITH entries AS (
    SELECT
        CASE
            WHEN score IN (-5, -4) THEN 'very_negative' WHEN score IN (-3, -2, -1) THEN 'negative'
            WHEN score IN (1, 2, 3) THEN 'positive' WHEN score IN (4, 5) THEN 'very_positive'
        END AS bucket,
        term, 'list' AS origin
    FROM {{load_lexicon}}
    UNION ALL
    SELECT bucket, term, 'extras' FROM lexicon_extras
)
SELECT bucket, term, bool_or(origin = 'list') AS in_list, bool_or(origin = 'extras') AS in_extras
FROM entries
WHERE bucket IN ('very_negative', 'negative', 'positive', 'very_positive') AND term <> ''
GROUP BY ALL
