WITH plays AS (
    SELECT user_id, unnest(played).item AS item, end_ts AS ts FROM {{final_records}}
    UNION ALL SELECT user_id, item, ts FROM {{clean_events}} WHERE kind = 'played'
), numbered AS (
    SELECT user_id, ts, split_part(item, 'e', 1) AS series, try_cast(split_part(item, 'e', 2) AS INT) AS episode
    FROM plays WHERE regexp_full_match(item, '[0-9]+e[0-9]{1,9}')
), known AS (
    SELECT DISTINCT series, episode FROM numbered
), users AS (
    SELECT user_id, series, list_sort(list(DISTINCT episode)) AS episodes,
        first(episode ORDER BY ts DESC, episode DESC) AS last_episode, max(ts) AS last_ts
    FROM numbered GROUP BY ALL
)
SELECT user_id, series, episodes, last_episode, last_ts, count(*) AS n_known,
    min(episode) FILTER (episode > last_episode AND NOT list_contains(episodes, episode)) AS next_episode
FROM users JOIN known USING (series)
GROUP BY ALL
