SELECT make_timestamp(start_ts * 1000000)::DATE AS day,
    CASE kid WHEN true THEN 'kid' WHEN false THEN 'adult' ELSE 'unknown' END AS audience,
    count(*) AS n_sessions,
    count(DISTINCT user_id) AS n_users,
    count(playing) AS n_playing,
    list_unique(flatten(list(items)))::BIGINT AS n_titles,
    sum(end_ts - start_ts)::BIGINT AS total_seconds,
    median(end_ts - start_ts) AS median_seconds
FROM {{segments_with_items}}
LEFT JOIN (SELECT DISTINCT user_id, run, segment, true AS playing FROM {{placed_facts}} WHERE kind = 'played')
    USING (user_id, run, segment)
GROUP BY ALL
