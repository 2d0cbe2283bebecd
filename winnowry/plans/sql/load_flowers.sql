WITH fields AS (
    SELECT line_id, string_split(line, ',') AS f,
        [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(x AS DOUBLE) END
         FOR x IN f[1:4]] AS m
    FROM flower_lines
)
SELECT line_id, m[1] AS sepal_l, m[2] AS sepal_w, m[3] AS petal_l, m[4] AS petal_w, f[5] AS species
FROM fields
WHERE len([x FOR x IN m IF x >= 0 AND isfinite(x)]) = 4 AND f[5] <> ''
