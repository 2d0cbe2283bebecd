WITH spans AS (
    SELECT f.item, f.user_id, f.session_id, f.ts - lag(f.ts) OVER viewing AS seconds,
        CASE WHEN lag(e.type) OVER viewing = 'Stop' OR e.type = 'Play' THEN 'nowhere'
            WHEN lag(e.type) OVER viewing = 'Pause' OR e.type = 'Resume' THEN 'paused' ELSE 'watched' END AS spent
    FROM {{clean_events}} f JOIN {{read_events}} e USING (line_id)
    WHERE kind = 'played'
    WINDOW viewing AS (PARTITION BY f.item, f.user_id, f.session_id ORDER BY f.ts, line_id)
), viewings AS (
    SELECT item, user_id, session_id, coalesce(sum(seconds) FILTER (spent = 'watched'), 0) AS watched,
        coalesce(sum(seconds) FILTER (spent = 'paused'), 0) AS paused
    FROM spans GROUP BY ALL
)
SELECT item, count(*) AS n_viewings, count(DISTINCT user_id) AS n_users, sum(watched)::BIGINT AS watched_seconds,
    sum(paused)::BIGINT AS paused_seconds, median(watched::DOUBLE) AS median_seconds
FROM viewings GROUP BY item
