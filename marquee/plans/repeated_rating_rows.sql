-- Distinct ratings rows occurring more than once, nulls equal.
SELECT user_id, movie_id, rating, ts_epoch, count(*) AS n_copies
FROM ratings GROUP BY user_id, movie_id, rating, ts_epoch HAVING count(*) >= 2
