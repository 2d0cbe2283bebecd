-- Every final record and title in any of its collections, with the names of those collections.
WITH collections AS (
    UNPIVOT (
        SELECT line_id, user_id, kid, popular || recommended || recent || recommendations || searched AS shown,
            hover, browsed, queued,
            [e.item FOR e IN played] AS played, [e.item FOR e IN rated] AS rated, [e.item FOR e IN reviewed] AS reviewed
        FROM {{final_records}}
    ) ON shown, hover, browsed, queued, played, rated, reviewed INTO NAME collection VALUE items
)
SELECT line_id, item, user_id, kid, list(DISTINCT collection) AS found_in
FROM (SELECT *, unnest(items) AS item FROM collections)
WHERE item IS NOT NULL
GROUP BY ALL
