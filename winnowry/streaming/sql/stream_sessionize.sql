SELECT * FROM {{segments_with_items}}
