WITH flown AS (
    SELECT origin, dep_delay, month, weekday, dep_time // 100 AS hour, true_days
    FROM {{load_flights}} JOIN {{holiday_distance}} USING (flight_date)
    WHERE cancelled = '0' AND origin IS NOT NULL AND dep_delay IS NOT NULL
)
SELECT origin, factor, value, count(*) AS n_flights, count(*) FILTER (dep_delay >= 15) AS n_delayed,
    n_delayed / n_flights AS delayed_share, avg(dep_delay) AS mean_delay
FROM (UNPIVOT flown ON month, weekday, hour, true_days INTO NAME factor VALUE value)
GROUP BY origin, factor, value
