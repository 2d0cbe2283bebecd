SELECT line_id, item, user_id, kid,
    'played' IN found_in AS played, 'rated' IN found_in AS rated, 'reviewed' IN found_in AS reviewed
FROM {{title_mentions}}
WHERE played OR rated OR reviewed
