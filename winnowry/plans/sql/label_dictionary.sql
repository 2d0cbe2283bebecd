SELECT species, (row_number() OVER (ORDER BY species) - 1)::DOUBLE AS label, count(*) AS n_rows
FROM {{load_flowers}}
GROUP BY species
