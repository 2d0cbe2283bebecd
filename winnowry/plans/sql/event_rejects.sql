SELECT line_id,
    CASE
        WHEN NOT is_json THEN 'not_json'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN session_id IS NULL THEN 'no_session'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN type IS NULL THEN 'no_type'
        WHEN is_playback IS NOT NULL AND NOT (is_playback AND empty_payload) THEN 'bad_payload'
    END AS reason,
    line
FROM {{parsed_log_lines}}
LEFT JOIN (SELECT DISTINCT line_id, kind = 'played' AS is_playback FROM {{candidate_facts}} WHERE NOT complete)
    USING (line_id)
WHERE reason IS NOT NULL
