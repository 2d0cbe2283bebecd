SELECT * EXCLUDE (server, received_at, line, is_json, empty_payload)
FROM {{parsed_log_lines}}
WHERE is_json
