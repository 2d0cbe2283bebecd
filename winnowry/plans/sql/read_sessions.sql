WITH objects AS (
    SELECT line_id, try_cast(line AS JSON) AS doc FROM session_lines WHERE json_type(doc) = 'OBJECT'
), members AS (
    SELECT line_id, member.key, member.type, json_extract_string(member.value, '$') AS text
    FROM objects, json_each(doc) AS member
), faulty AS (
    SELECT line_id FROM members
    WHERE NOT CASE
        WHEN key IN ('user', 'session', 'kid') THEN type NOT IN ('OBJECT', 'ARRAY')
        WHEN key IN ('start', 'end') THEN
            type = 'NULL' OR (regexp_full_match(text, ' *[+-]?\d+ *') AND try_cast(text AS BIGINT) IS NOT NULL)
        WHEN key IN ('played', 'rated', 'reviewed') THEN type IN ('OBJECT', 'NULL')
        WHEN key IN ('popular', 'recommended', 'recent', 'recommendations', 'searched', 'hover', 'queued', 'browsed',
            'actions') THEN type IN ('ARRAY', 'NULL')
        ELSE false
    END
), records AS (
    SELECT line_id, from_json(doc, '{
        "user": "VARCHAR", "session": "VARCHAR", "start": "BIGINT", "end": "BIGINT", "kid": "VARCHAR",
        "popular": ["VARCHAR"], "recommended": ["VARCHAR"], "recent": ["VARCHAR"], "recommendations": ["VARCHAR"],
        "searched": ["VARCHAR"], "hover": ["VARCHAR"], "queued": ["VARCHAR"], "browsed": ["VARCHAR"],
        "actions": ["VARCHAR"], "played": "MAP(VARCHAR, VARCHAR)", "rated": "MAP(VARCHAR, VARCHAR)",
        "reviewed": "MAP(VARCHAR, STRUCT(rating VARCHAR, length VARCHAR))"}') AS r
    FROM objects ANTI JOIN faulty USING (line_id)
)
SELECT line_id, r.user AS user_id, r.session AS session_id,
    coalesce(r.start, 0) AS start_ts, coalesce(r."end", 0) AS end_ts,
    CASE r.kid WHEN 'true' THEN true WHEN 'false' THEN false END AS kid,
    coalesce(r.popular, []) AS popular, coalesce(r.recommended, []) AS recommended, coalesce(r.recent, []) AS recent,
    coalesce(r.recommendations, []) AS recommendations, coalesce(r.searched, []) AS searched,
    coalesce(r.hover, []) AS hover, coalesce(r.queued, []) AS queued, coalesce(r.browsed, []) AS browsed,
    coalesce(r.actions, []) AS actions,
    coalesce(list_sort([{'item': e.key, 'marker': e.value} FOR e IN map_entries(r.played)]), []) AS played,
    coalesce(list_sort([{'item': e.key, 'rating': e.value} FOR e IN map_entries(r.rated)]), []) AS rated,
    coalesce(list_sort([
        {'item': e.key, 'rating': e.value.rating, 'length': e.value.length} FOR e IN map_entries(r.reviewed)
    ]), []) AS reviewed
FROM records
