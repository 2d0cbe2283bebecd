SELECT model, count(*) FILTER (usable) AS n_rows, count(*) - n_rows AS n_skipped,
    count(*) FILTER (usable AND prediction = label) AS n_correct, n_correct / nullif(n_rows, 0) AS accuracy
FROM (SELECT *, NOT isnan(prediction) AND NOT isnan(label) AS usable FROM prediction_log)
WHERE model IS NOT NULL
GROUP BY model
