SELECT line_id, kind, user_id, position, printf('%s,%10d,%s', user_id, ts, session_id) AS event_key
FROM {{placed_facts}}
