SELECT window_start, count(*) AS n_messages, count(*) FILTER (contains(text, 'error')) AS n_errors,
    n_errors / n_messages AS error_share
FROM {{stream_sliding_window}}
GROUP BY window_start
