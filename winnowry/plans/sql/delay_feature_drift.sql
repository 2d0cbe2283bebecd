WITH names AS (
    SELECT unnest(['month', 'day', 'weekday', 'hour', 'distance', 'holiday_days', 'label']) AS feature,
        unnest(range(1, 8)) AS place
), cells AS (
    SELECT feature, year, [month, day, weekday, hour, distance, holiday_days, label][place] AS value
    FROM {{flight_features}}, names
), moments AS (
    SELECT feature, count(*) FILTER (year = 2007) AS n_train, count(*) FILTER (year = 2008) AS n_test,
        avg(value) FILTER (year = 2007) AS train_mean, avg(value) FILTER (year = 2008) AS test_mean,
        stddev_samp(value) FILTER (year = 2007) AS train_deviation,
        stddev_samp(value) FILTER (year = 2008) AS test_deviation
    FROM names LEFT JOIN cells USING (feature) GROUP BY feature
), gaps AS (
    SELECT feature, abs(count(*) FILTER (year = 2007) OVER up_to / nullif(n_train, 0)
        - count(*) FILTER (year = 2008) OVER up_to / nullif(n_test, 0)) AS gap
    FROM cells JOIN moments USING (feature)
    WINDOW up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT *, (test_mean - train_mean) / nullif(train_deviation, 0) AS mean_shift,
    (SELECT max(gap) FROM gaps WHERE gaps.feature = moments.feature) AS max_gap
FROM moments
