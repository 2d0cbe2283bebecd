SELECT window_start, count(*) AS n_messages,
    sum(n_very_negative)::BIGINT AS n_very_negative, sum(n_negative)::BIGINT AS n_negative,
    sum(n_positive)::BIGINT AS n_positive, sum(n_very_positive)::BIGINT AS n_very_positive,
    sum(balance)::BIGINT AS balance
FROM {{stream_sliding_window}} JOIN {{message_sentiment}} USING (message_id)
GROUP BY window_start
