WITH fields AS (
    SELECT line_id,
        [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
         FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f,
        [CASE WHEN regexp_full_match(x, ' *[+-]?\d+ *') THEN try_cast(x AS INT) END FOR x IN f[1:6]] AS whole,
        [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(x AS DOUBLE) END
         FOR x IN [f[16], f[19]]] AS n
    FROM flight_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
)
SELECT line_id, try(make_date(whole[1], whole[2], whole[3])) AS flight_date,
    whole[1] AS year, whole[2] AS month, whole[3] AS day, whole[4] AS weekday, whole[6] AS dep_time,
    CASE WHEN isfinite(n[1]) THEN n[1] END AS dep_delay, f[17] AS origin, n[2] AS distance, f[22] AS cancelled
FROM fields
WHERE len(f) >= 22 AND year BETWEEN 1 AND 9999 AND flight_date IS NOT NULL AND weekday IS NOT NULL
    AND dep_time BETWEEN 0 AND 2400 AND isfinite(distance)
