WITH totals AS (
    SELECT count(DISTINCT line_id) FILTER (kid) AS kid_sessions,
        count(DISTINCT line_id) FILTER (NOT kid) AS adult_sessions,
        count(*) FILTER (kid) + count(DISTINCT item) AS kid_mass,
        count(*) FILTER (NOT kid) + count(DISTINCT item) AS adult_mass
    FROM {{engaged_titles}}
    WHERE kid IS NOT NULL
), evidence AS (
    SELECT item, ln(((n_kid + 1) / kid_mass) / ((n_adult + 1) / adult_mass)) AS log_odds
    FROM {{title_audience}}, totals
    WHERE n_kid + n_adult > 0
)
SELECT line_id, user_id, count(log_odds) AS n_known,
    1 / (1 + any_value((adult_sessions + 1) / (kid_sessions + 1)) * exp(-coalesce(sum(log_odds), 0)))
        AS kid_probability,
    kid_probability > 0.5 AS predicted_kid
FROM {{engaged_titles}} LEFT JOIN evidence USING (item), totals
WHERE kid IS NULL
GROUP BY line_id, user_id
