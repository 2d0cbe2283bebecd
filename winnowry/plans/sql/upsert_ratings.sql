WITH archived AS (
    SELECT user_id, unnest(rated, recursive := true), end_ts AS ts, 'archive' AS source, line_id FROM {{final_records}}
), logged AS (
    SELECT user_id, item, rating, ts, 'log' AS source, line_id FROM {{clean_events}} WHERE kind = 'rated'
)
SELECT user_id, item, rating::INT AS rating, ts, source
FROM (FROM archived UNION ALL FROM logged)
WHERE rating IN ('1', '2', '3', '4', '5')
QUALIFY row_number() OVER (PARTITION BY user_id, item ORDER BY ts DESC, source = 'log' DESC, line_id DESC) = 1
