WITH examples AS (
    SELECT line_id, CASE year WHEN 2007 THEN 'train' ELSE 'test' END AS split, label,
        month, day, weekday, hour, distance, holiday_days
    FROM {{flight_features}}
    WHERE year IN (2007, 2008)
)
SELECT line_id, split, label,
    coalesce(
        (COLUMNS(* EXCLUDE (line_id, split, label))
            - avg(COLUMNS(* EXCLUDE (line_id, split, label))) FILTER (split = 'train') OVER ())
        / nullif(stddev_samp(COLUMNS(* EXCLUDE (line_id, split, label))) FILTER (split = 'train') OVER (), 0),
        0)
FROM examples
