SELECT user_id, session_id, start_ts, end_ts, kid, line_id, n_versions FROM {{final_records}}
