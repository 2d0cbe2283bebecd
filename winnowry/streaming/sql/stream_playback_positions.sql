SELECT user_id, item, marker, ts, session_id
FROM {{placed_facts}}
WHERE kind = 'played'
QUALIFY position = max(position) OVER (PARTITION BY user_id, item)
