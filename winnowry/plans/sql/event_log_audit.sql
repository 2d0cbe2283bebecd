WITH lines AS (
    SELECT *,
        line_id IN (SELECT line_id FROM {{clean_events}}) AS kept,
        line_id IN (SELECT line_id FROM {{event_rejects}}) AS rejected,
        line_id > min(line_id) OVER (PARTITION BY line) AS seen_before
    FROM {{parsed_log_lines}}
)
SELECT server, make_timestamp(epoch_us(received_at))::DATE AS day,
    count(*) AS n_lines,
    count(*) FILTER (kept) AS n_kept,
    count(*) FILTER (rejected) AS n_rejected,
    count(*) FILTER (NOT kept AND NOT rejected) AS n_ignored,
    count(*) FILTER (repaired) AS n_repaired,
    count(*) FILTER (kept AND seen_before) AS n_repeated,
    count(*) FILTER (kept AND floor(epoch(received_at)) - ts > 3600) AS n_late
FROM lines
GROUP BY ALL
