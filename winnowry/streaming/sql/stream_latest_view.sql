SELECT * FROM {{stream_ingest_messages}} QUALIFY created_at > max(created_at) OVER () - 10
