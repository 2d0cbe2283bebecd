WITH so_far AS (
    SELECT user_id, position, run, segment, session_id, min(ts) OVER w AS start_ts, ts AS end_ts,
        CASE
            WHEN bool_or(kind IN ('account', 'verify')) OVER w THEN false
            ELSE bool_or(detail = 'kid') FILTER (kind = 'parental') OVER w
        END AS kid,
        coalesce(flatten(list(items) FILTER (kind = 'popular') OVER w), []) AS popular,
        coalesce(flatten(list(items) FILTER (kind = 'recommended') OVER w), []) AS recommended,
        coalesce(flatten(list(items) FILTER (kind = 'recent') OVER w), []) AS recent,
        coalesce(flatten(list(items) FILTER (kind = 'recommendations') OVER w), []) AS recommendations,
        coalesce(flatten(list(items) FILTER (kind = 'searched') OVER w), []) AS searched,
        coalesce(list(item) FILTER (kind = 'hover') OVER w, []) AS hover,
        coalesce(list(item) FILTER (kind = 'queued') OVER w, []) AS queued,
        coalesce(list(item) FILTER (kind = 'browsed') OVER w, []) AS browsed,
        coalesce(list(action) FILTER (action IS NOT NULL) OVER w, []) AS actions,
        coalesce(list(struct_pack(item, marker)) FILTER (kind = 'played') OVER w, []) AS plays,
        coalesce(list(struct_pack(item, rating)) FILTER (kind = 'rated') OVER w, []) AS ratings,
        coalesce(list(struct_pack(item, rating, length)) FILTER (kind = 'reviewed') OVER w, []) AS reviews
    FROM {{placed_facts}}
    WINDOW w AS (PARTITION BY user_id, run, segment ORDER BY position)
), newest_first AS (
    SELECT *,
        list_reverse([e.item FOR e IN plays]) AS play_items,
        list_reverse([e.item FOR e IN ratings]) AS rating_items,
        list_reverse([e.item FOR e IN reviews]) AS review_items
    FROM so_far
)
SELECT * EXCLUDE (plays, ratings, reviews, play_items, rating_items, review_items),
    [plays[-list_position(play_items, i)] FOR i IN list_sort(list_distinct(play_items))] AS played,
    [ratings[-list_position(rating_items, i)] FOR i IN list_sort(list_distinct(rating_items))] AS rated,
    [reviews[-list_position(review_items, i)] FOR i IN list_sort(list_distinct(review_items))] AS reviewed
FROM newest_first
