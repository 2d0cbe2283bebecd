WITH titles AS (
    SELECT make_timestamp(ts * 1000000)::DATE AS day,
        CASE kid WHEN true THEN 'kid' WHEN false THEN 'adult' ELSE 'unknown' END AS audience,
        item, count(DISTINCT user_id) AS n_users, count(DISTINCT (user_id, run, segment)) AS n_sessions
    FROM {{placed_facts}} JOIN {{session_segments}} USING (user_id, run, segment)
    WHERE kind = 'played'
    GROUP BY ALL
)
SELECT day, audience,
    (row_number() OVER (PARTITION BY day, audience ORDER BY n_users DESC, n_sessions DESC, item))::INT AS rank,
    item, n_users, n_sessions
FROM titles
QUALIFY rank <= 10
