-- Every fact with its position, run and segment.
WITH ordered AS (
    SELECT *, row_number() OVER w AS position, session_id IS DISTINCT FROM lag(session_id) OVER w AS opens_run
    FROM {{clean_events}}
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, session_id, line_id, kind)
), in_runs AS (
    SELECT *, count(*) FILTER (opens_run) OVER (PARTITION BY user_id ORDER BY position) AS run FROM ordered
)
SELECT *, count(*) FILTER (kind = 'parental') OVER (PARTITION BY user_id, run ORDER BY position) AS segment,
    CASE kind
        WHEN 'login' THEN 'login' WHEN 'logout' THEN 'logout' WHEN 'queue_view' THEN 'reviewedQueue'
        WHEN 'verify' THEN 'verifiedPassword' WHEN 'account' THEN detail
    END AS action
FROM in_runs
