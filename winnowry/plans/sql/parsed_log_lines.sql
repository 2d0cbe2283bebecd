-- Every log line with its event fields, which are null if the line is no JSON object even after repair.
WITH attempts AS (
    SELECT *, try_cast(line AS JSON) AS as_is, try_cast(replace(line, '""', '"') AS JSON) AS mended
    FROM event_log
), objects AS (
    SELECT *, CASE WHEN json_type(as_is) = 'OBJECT' THEN as_is WHEN json_type(mended) = 'OBJECT' THEN mended END AS doc
    FROM attempts
), extracted AS (
    SELECT *,
        list_transform(
            json_extract(doc, [
                '$.user', '$.type', '$.sessionID', '$.session_id', '$.createdAt', '$.craetedAt', '$.created_at',
                '$.payload.itemId', '$.payload.item_id', '$.payload.subAction', '$.payload.new',
                '$.payload.marker', '$.payload.rating', '$.payload.length']),
            lambda v: CASE WHEN json_type(v) NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(v, '$') END) AS texts,
        list_transform(
            json_extract(doc, [
                '$.payload.popular', '$.payload.recommended', '$.payload.recent',
                '$.payload.recs', '$.payload.results']),
            lambda v: CASE WHEN json_type(v) = 'ARRAY' THEN json_extract_string(v, '$[*]') END) AS lists
    FROM objects
), timed AS (
    SELECT *,
        regexp_extract(
            coalesce(texts[5], texts[6], texts[7]),
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?(?:Z|([+-])(\d\d):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']) AS t
    FROM extracted
)
SELECT line_id, server, received_at, line,
    doc IS NOT NULL AS is_json,
    coalesce(json_extract(doc, '$.payload')::VARCHAR = '{}', false) AS empty_payload,
    doc IS NOT NULL AND json_type(as_is) IS DISTINCT FROM 'OBJECT' AS repaired,
    texts[1] AS user_id,
    coalesce(texts[3], texts[4]) AS session_id,
    epoch(try_cast(t.clock AS TIMESTAMP))::BIGINT
        - coalesce(try_cast(t.sign || t.hours AS INT) * 3600 + try_cast(t.sign || t.minutes AS INT) * 60, 0) AS ts,
    texts[2] AS type,
    coalesce(texts[8], texts[9]) AS item,
    texts[10] AS sub_action, texts[11] AS new_mode, texts[12] AS marker, texts[13] AS rating, texts[14] AS length,
    lists[1] AS popular, lists[2] AS recommended, lists[3] AS recent, lists[4] AS recs, lists[5] AS results
FROM timed
