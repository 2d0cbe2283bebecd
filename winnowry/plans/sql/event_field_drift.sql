WITH spellings (field, spelling, parent) AS (
    VALUES ('sessionID', 'sessionID', '$.'), ('sessionID', 'session_id', '$.'),
        ('createdAt', 'createdAt', '$.'), ('createdAt', 'craetedAt', '$.'), ('createdAt', 'created_at', '$.'),
        ('itemId', 'itemId', '$.payload.'), ('itemId', 'item_id', '$.payload.')
), lines AS (
    SELECT server, make_timestamp(epoch_us(received_at))::DATE AS day,
        try_cast(CASE WHEN repaired THEN replace(line, '""', '"') ELSE line END AS JSON) AS doc
    FROM {{parsed_log_lines}}
)
SELECT day, field, spelling, count(*) AS n_lines, count(DISTINCT server) AS n_servers,
    count(*) / sum(count(*)) OVER (PARTITION BY day, field) AS share
FROM lines JOIN spellings ON json_extract_string(doc, parent || spelling) IS NOT NULL
GROUP BY day, field, spelling
