WITH shown AS (
    SELECT user_id, run, segment, position, kind, unnest(items) AS item, generate_subscripts(items, 1) AS slot
    FROM {{placed_facts}}
), judged AS (
    SELECT kind, slot, EXISTS (
        SELECT 1 FROM {{placed_facts}} p
        WHERE p.kind = 'played' AND p.user_id = s.user_id AND p.run = s.run AND p.segment = s.segment
            AND p.item = s.item AND p.position > s.position
    ) AS converted
    FROM shown s
    WHERE item IS NOT NULL
)
SELECT kind AS surface, slot::INT AS slot, count(*) AS n_impressions, count(*) FILTER (converted) AS n_converted,
    avg(converted::INT) AS rate
FROM judged
GROUP BY ALL
