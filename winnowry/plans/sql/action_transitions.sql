WITH events AS (
    SELECT user_id, run, line_id, type, f.ts, min(position) AS position
    FROM {{placed_facts}} f JOIN {{read_events}} USING (line_id, user_id)
    GROUP BY ALL
), steps AS (
    SELECT lag(type) OVER w AS from_type, type AS to_type, ts - lag(ts) OVER w AS seconds
    FROM events
    WINDOW w AS (PARTITION BY user_id, run ORDER BY position)
)
SELECT from_type, to_type, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share, avg(seconds) AS mean_seconds
FROM steps
WHERE from_type IS NOT NULL
GROUP BY from_type, to_type
