-- Every segment with the titles that it played, rated or reviewed.
SELECT s.*, coalesce(e.items, []) AS items
FROM {{session_segments}} s
LEFT JOIN (
    SELECT user_id, run, segment, list(DISTINCT item ORDER BY item) AS items
    FROM {{placed_facts}}
    WHERE kind IN ('played', 'rated', 'reviewed')
    GROUP BY ALL
) e USING (user_id, run, segment)
