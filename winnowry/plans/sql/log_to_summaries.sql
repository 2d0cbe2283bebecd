SELECT user_id, session_id, start_ts, end_ts, kid, items,
    printf('%s,%010d,%010d%c%s,%s', user_id, start_ts, end_ts, 9, coalesce(kid::VARCHAR, 'null'),
        coalesce(array_to_string(items, ','), '')) AS summary
FROM {{segments_with_items}}
