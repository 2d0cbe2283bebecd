SELECT item,
    (row_number() OVER (PARTITION BY item ORDER BY n_shared / n_either DESC, n_shared DESC, other_item))::INT AS rank,
    other_item, n_shared, n_shared / n_either AS similarity
FROM {{title_pairs}}
QUALIFY rank <= 10
