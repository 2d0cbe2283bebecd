WITH facts AS (
    SELECT * EXCLUDE (session_id),
        position = max(position) OVER (PARTITION BY user_id, run, segment, kind, item) AS is_last
    FROM {{placed_facts}}
)
SELECT user_id, run, segment, session_id, start_ts, end_ts, kid,
    coalesce(flatten(list(items ORDER BY position) FILTER (kind = 'popular')), []) AS popular,
    coalesce(flatten(list(items ORDER BY position) FILTER (kind = 'recommended')), []) AS recommended,
    coalesce(flatten(list(items ORDER BY position) FILTER (kind = 'recent')), []) AS recent,
    coalesce(flatten(list(items ORDER BY position) FILTER (kind = 'recommendations')), []) AS recommendations,
    coalesce(flatten(list(items ORDER BY position) FILTER (kind = 'searched')), []) AS searched,
    coalesce(list(item ORDER BY position) FILTER (kind = 'hover'), []) AS hover,
    coalesce(list(item ORDER BY position) FILTER (kind = 'queued'), []) AS queued,
    coalesce(list(item ORDER BY position) FILTER (kind = 'browsed'), []) AS browsed,
    coalesce(list(action ORDER BY position) FILTER (action IS NOT NULL), []) AS actions,
    coalesce(list(struct_pack(item, marker) ORDER BY item) FILTER (kind = 'played' AND is_last), []) AS played,
    coalesce(list(struct_pack(item, rating) ORDER BY item) FILTER (kind = 'rated' AND is_last), []) AS rated,
    coalesce(list(struct_pack(item, rating, length) ORDER BY item) FILTER (kind = 'reviewed' AND is_last), [])
        AS reviewed
FROM {{session_segments}} LEFT JOIN facts USING (user_id, run, segment)
GROUP BY ALL
