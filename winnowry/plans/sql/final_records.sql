-- The winning version of every archived session, whole.
SELECT *, count(*) OVER (PARTITION BY user_id, session_id, start_ts) AS n_versions
FROM {{read_sessions}}
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, session_id, start_ts ORDER BY end_ts DESC, line_id DESC) = 1
