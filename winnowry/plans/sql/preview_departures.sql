SELECT * FROM {{flight_features}} WHERE year = 2007 ORDER BY line_id LIMIT 5
