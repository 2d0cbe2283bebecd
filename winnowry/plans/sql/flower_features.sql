SELECT line_id, label, [petal_l, petal_w, sepal_l, sepal_w] AS features
FROM {{load_flowers}} JOIN {{label_dictionary}} USING (species)
