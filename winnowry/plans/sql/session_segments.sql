WITH filled AS (
    SELECT user_id, run, segment, session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
        bool_or(kind IN ('account', 'verify')) AS adult_acted,
        bool_or(detail = 'kid') FILTER (kind = 'parental') AS opened_for_kid
    FROM {{placed_facts}}
    GROUP BY ALL
), closed AS (
    SELECT user_id, run, segment - 1 AS segment, session_id, ts AS closed_at, detail AS next_mode
    FROM {{placed_facts}}
    WHERE kind = 'parental'
)
SELECT user_id, run, segment, session_id,
    coalesce(first_ts, closed_at) AS start_ts,
    coalesce(last_ts, closed_at) AS end_ts,
    CASE WHEN next_mode IS NOT NULL THEN next_mode <> 'kid' WHEN adult_acted THEN false ELSE opened_for_kid END AS kid,
    coalesce(n, 0) AS n_facts
FROM filled FULL JOIN closed USING (user_id, run, segment, session_id)
