SELECT message_id, epoch(date_trunc('second', arrived_at))::BIGINT AS created_at, text FROM messages
