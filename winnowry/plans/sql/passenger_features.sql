SELECT line_id, survived::DOUBLE AS label, pclass,
    CASE
        WHEN p.age IS NULL OR p.age < 16 THEN 0 WHEN sex = 'male' THEN 1 WHEN sex = 'female' THEN 2 ELSE -1
    END::DOUBLE AS person_group,
    coalesce(p.age, 0) AS age, sibsp
FROM {{load_passengers}} p
