WITH train AS (
    FROM {{load_flowers}} JOIN {{random_split}} USING (line_id, species) WHERE split = 'train'
), sums AS (
    SELECT species, feature, count(*) AS n_rows, sum(measure) AS total
    FROM (UNPIVOT train ON petal_l, petal_w, sepal_l, sepal_w INTO NAME feature VALUE measure)
    GROUP BY ALL
)
SELECT species, feature, n_rows,
    ln((n_rows + 1) / sum(n_rows + 1) OVER (PARTITION BY feature)) AS log_prior,
    ln((total + 1) / sum(total + 1) OVER (PARTITION BY species)) AS log_likelihood
FROM sums
