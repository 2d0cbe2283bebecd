SELECT live.*
FROM {{stream_latest_view}} live JOIN messages USING (message_id)
WHERE contains(live.text, 'error')
ORDER BY arrived_at, message_id
LIMIT 10
