SELECT model, label, prediction, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY model, label) AS label_share
FROM prediction_log
WHERE model IS NOT NULL AND NOT isnan(prediction) AND NOT isnan(label)
GROUP BY model, label, prediction
