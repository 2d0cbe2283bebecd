WITH fields AS (
    SELECT line_id,
        [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
         FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f,
        [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(x AS DOUBLE) END
         FOR x IN f] AS n
    FROM passenger_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
)
SELECT line_id, n[1]::INT AS survived, n[2] AS pclass, f[3] AS name, f[4] AS sex, n[5] AS age, n[6] AS sibsp,
    f[7] AS parch, f[8] AS ticket, f[9] AS fare, f[10] AS cabin, f[11] AS embarked
FROM fields
WHERE len(f) >= 11 AND regexp_full_match(f[1], ' *[+-]?\d+ *') AND n[1] IN (0, 1)
    AND isfinite(n[2]) AND isfinite(n[6]) AND (f[5] IS NULL OR isfinite(n[5]))
