SELECT f.pclass, person_group, count(*) AS n_passengers, count(*) FILTER (label = 1) AS n_survived,
    count(*) FILTER (p.age IS NULL) AS n_age_missing, avg(label) AS survival_rate, avg(p.age) AS mean_age
FROM {{passenger_features}} f JOIN {{load_passengers}} p USING (line_id)
GROUP BY ALL
