SELECT created_at - age AS window_start, created_at - age + 10 AS window_end, message_id, created_at, text
FROM {{stream_ingest_messages}}, range(10) AS ages (age)
