SELECT line_id, user_id, start_ts, end_ts, kid,
    list_sort(list_distinct(
        [e.item FOR e IN played] || [e.item FOR e IN rated] || [e.item FOR e IN reviewed])) AS items,
    printf('%s,%010d,%010d%c%s,%s', coalesce(user_id, 'null'), start_ts, end_ts, 9, coalesce(kid::VARCHAR, 'null'),
        coalesce(array_to_string(items, ','), '')) AS summary
FROM {{read_sessions}}
