SELECT user_id, run, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_facts
FROM {{placed_facts}}
GROUP BY ALL
