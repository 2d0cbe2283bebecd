SELECT item, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS deviation,
    [count(*) FILTER (rating = 1), count(*) FILTER (rating = 2), count(*) FILTER (rating = 3),
     count(*) FILTER (rating = 4), count(*) FILTER (rating = 5)] AS histogram
FROM {{upsert_ratings}}
GROUP BY item
