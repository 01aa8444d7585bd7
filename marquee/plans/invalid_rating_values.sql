-- Ratings rows whose score is missing or not a whole star 1-5.
SELECT user_id, movie_id, rating, ts_epoch, CASE WHEN rating IS NULL THEN 'null' ELSE 'out_of_range' END AS issue
FROM ratings WHERE rating IS NULL OR rating NOT IN (1, 2, 3, 4, 5)
