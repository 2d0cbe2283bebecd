SELECT line_id, strftime(flight_date, '%Y%m%d') AS date_key, year, dep_delay, (dep_delay >= 15)::DOUBLE AS label,
    month, day, weekday, dep_time // 100 AS hour, distance, holiday_days
FROM {{load_flights}} JOIN {{holiday_distance}} USING (flight_date)
WHERE cancelled = '0' AND origin = 'ORD' AND dep_delay IS NOT NULL
