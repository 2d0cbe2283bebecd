-- The facts that events of a known type would give, and whether all their needed fields are there.
WITH kinds AS (
    SELECT *, unnest(CASE
        WHEN type = 'Account' AND sub_action = 'parentalControls' THEN ['parental']
        WHEN type = 'Home' THEN ['popular', 'recommended', 'recent']
        WHEN type IN ('Play', 'Pause', 'Position', 'Stop', 'Advance', 'Resume') THEN ['played']
        ELSE [MAP {
            'Account': 'account', 'AddToQueue': 'queued', 'Hover': 'hover', 'ItemPage': 'browsed', 'Rate': 'rated',
            'WriteReview': 'reviewed', 'Recommendations': 'recommendations', 'Search': 'searched', 'Login': 'login',
            'Logout': 'logout', 'Queue': 'queue_view', 'VerifyPassword': 'verify'}[type]]
    END) AS kind
    FROM {{read_events}}
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT line_id, kind, user_id, session_id, ts,
    CASE WHEN kind IN ('queued', 'hover', 'browsed', 'played', 'rated', 'reviewed') THEN item END AS item,
    CASE kind
        WHEN 'popular' THEN popular WHEN 'recommended' THEN recommended WHEN 'recent' THEN recent
        WHEN 'recommendations' THEN recs WHEN 'searched' THEN results
    END AS items,
    CASE WHEN kind = 'played' THEN marker END AS marker,
    CASE WHEN kind IN ('rated', 'reviewed') THEN rating END AS rating,
    CASE WHEN kind = 'reviewed' THEN length END AS length,
    CASE kind WHEN 'parental' THEN new_mode WHEN 'account' THEN sub_action END AS detail,
    CASE
        WHEN kind IN ('queued', 'hover', 'browsed') THEN item IS NOT NULL
        WHEN kind = 'played' THEN item || marker IS NOT NULL
        WHEN kind = 'rated' THEN item || rating IS NOT NULL
        WHEN kind = 'reviewed' THEN item || rating || length IS NOT NULL
        WHEN type = 'Home' THEN popular IS NOT NULL AND recommended IS NOT NULL AND recent IS NOT NULL
        WHEN kind IN ('recommendations', 'searched') THEN items IS NOT NULL
        WHEN type = 'Account' THEN detail IS NOT NULL
        ELSE true
    END AS complete
FROM kinds
WHERE kind IS NOT NULL
