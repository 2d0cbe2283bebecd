SELECT item,
    count(*) FILTER (kid) AS n_kid, count(*) FILTER (NOT kid) AS n_adult, count(*) FILTER (kid IS NULL) AS n_unknown,
    count(DISTINCT user_id) AS n_users, avg(kid::INT) AS kid_share
FROM {{engaged_titles}}
GROUP BY item
