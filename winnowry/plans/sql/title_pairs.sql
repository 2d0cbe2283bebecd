-- Every ordered pair of titles that share a session, found the plain way.
WITH links AS (SELECT line_id, item, count(*) OVER (PARTITION BY item) AS n_sessions FROM {{engaged_titles}})
SELECT a.item, b.item AS other_item, count(*) AS n_shared, a.n_sessions + b.n_sessions - count(*) AS n_either
FROM links a JOIN links b ON a.line_id = b.line_id AND a.item <> b.item
GROUP BY a.item, b.item, a.n_sessions, b.n_sessions
