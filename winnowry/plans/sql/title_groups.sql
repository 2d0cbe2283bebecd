WITH RECURSIVE reachable (item, reached) AS (
    SELECT DISTINCT item, item FROM {{engaged_titles}}
    UNION
    SELECT r.item, p.other_item
    FROM reachable r JOIN {{title_pairs}} p ON p.item = r.reached
    WHERE p.n_shared >= 2 AND 5 * p.n_shared >= p.n_either
)
SELECT item, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY item
