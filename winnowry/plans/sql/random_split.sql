SELECT line_id, species,
    CASE WHEN ('0x' || md5('13:' || line_id)[1:8])::BIGINT % 100 < 60 THEN 'train' ELSE 'test' END AS split
FROM {{load_flowers}}
