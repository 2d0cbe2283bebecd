SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY arrived_at, message_id))::INT AS position,
    message_id, messages.text, count(*) OVER (PARTITION BY window_start) > 10 AS has_more
FROM {{stream_sliding_window}} JOIN messages USING (message_id)
QUALIFY position <= 10
