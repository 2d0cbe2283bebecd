SELECT item,
    count(*) FILTER ('shown' IN found_in) AS n_shown,
    count(*) FILTER ('hover' IN found_in) AS n_hovered,
    count(*) FILTER ('browsed' IN found_in) AS n_browsed,
    count(*) FILTER ('queued' IN found_in) AS n_queued,
    count(*) FILTER ('played' IN found_in) AS n_played,
    count(*) FILTER ('rated' IN found_in) AS n_rated,
    count(*) FILTER ('reviewed' IN found_in) AS n_reviewed,
    count(*) FILTER ('shown' IN found_in AND 'played' IN found_in) AS n_shown_played,
    n_shown_played / nullif(n_shown, 0) AS play_rate
FROM {{title_mentions}}
GROUP BY item
