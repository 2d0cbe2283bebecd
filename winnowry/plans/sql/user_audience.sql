SELECT user_id,
    count(*) FILTER (kid) AS n_kid, count(*) FILTER (NOT kid) AS n_adult, count(*) FILTER (kid IS NULL) AS n_unknown,
    CASE
        WHEN n_kid > 0 AND n_adult > 0 THEN 'mixed' WHEN n_kid > 0 THEN 'kid' WHEN n_adult > 0 THEN 'adult'
        ELSE 'unknown'
    END AS audience,
    last(kid ORDER BY start_ts, line_id) FILTER (kid IS NOT NULL) AS latest_kid,
    (SELECT count(DISTINCT item) FROM {{engaged_titles}} e WHERE e.user_id = s.user_id) AS n_titles
FROM {{compact_sessions}} s
GROUP BY user_id
