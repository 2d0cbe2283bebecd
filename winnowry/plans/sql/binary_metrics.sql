WITH metrics AS (
    SELECT model,
        count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 0 AND label = 0) AS tn,
        count(*) FILTER (prediction = 1 AND label = 0) AS fp, count(*) FILTER (prediction = 0 AND label = 1) AS fn,
        tp / nullif(tp + fp, 0) AS "precision",
        tp / nullif(tp + fn, 0) AS recall,
        2 * "precision" * recall / nullif("precision" + recall, 0) AS f1,
        (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy
    FROM prediction_log
    WHERE model IS NOT NULL
    GROUP BY model
), shown AS (
    SELECT *, [coalesce(x::DECIMAL(3, 2)::VARCHAR, 'null') FOR x IN ["precision", recall, f1, accuracy]] AS texts
    FROM metrics
)
SELECT * EXCLUDE (texts),
    printf('precision = %s, recall = %s, F1 = %s, accuracy = %s', texts[1], texts[2], texts[3], texts[4]) AS report
FROM shown
