WITH examples AS (
    SELECT line_id, label, [pclass, person_group, age, sibsp] AS x,
        (('0x' || md5('13:' || line_id)[1:8])::BIGINT % 5)::INT AS fold
    FROM {{passenger_features}}
    WHERE list_min(x) >= 0
), models AS (
    SELECT held_out AS fold, label AS class, count(*) AS n_rows,
        [sum(x[1]) + 1, sum(x[2]) + 1, sum(x[3]) + 1, sum(x[4]) + 1] AS masses
    FROM examples JOIN range(5) AS folds (held_out) ON fold <> held_out
    GROUP BY held_out, label
), predictions AS (
    SELECT fold, line_id, label, sum(n_rows)::BIGINT AS n_train,
        first(class ORDER BY
            ln(n_rows + 1) + list_dot_product(x, [ln(mass / list_sum(masses)) FOR mass IN masses]) DESC, class
        ) AS prediction
    FROM examples JOIN models USING (fold)
    GROUP BY fold, line_id, label
)
SELECT fold, n_train, count(*) AS n_test, count(*) FILTER (prediction = label) AS n_correct,
    n_correct / n_test AS accuracy
FROM predictions
GROUP BY fold, n_train
