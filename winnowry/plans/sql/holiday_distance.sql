WITH holidays AS (
    SELECT unnest([
        '2007-01-01', '2007-01-15', '2007-02-19', '2007-05-28', '2007-06-07', '2007-07-04', '2007-09-03', '2007-10-08',
        '2007-11-11', '2007-11-22', '2007-12-25', '2008-01-01', '2008-01-21', '2008-02-18', '2008-05-22', '2008-05-26',
        '2008-07-04', '2008-09-01', '2008-10-13', '2008-11-11', '2008-11-27', '2008-12-25'])::DATE AS h
)
SELECT d AS flight_date,
    min(abs(CASE
        WHEN d > h AND day(d) < day(h) THEN d - (h + to_months(datediff('month', h, d)::INT - 1))::DATE
        WHEN d < h AND day(d) > day(h) THEN day(d) - day(h) - day(last_day(d))
        ELSE day(d) - day(h)
    END))::INT AS holiday_days,
    least(min(abs(d - h)), 3000)::INT AS true_days
FROM (SELECT DISTINCT flight_date AS d FROM {{load_flights}}), holidays
GROUP BY d
