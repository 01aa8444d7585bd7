-- Each distinct ratings row once, nulls equal.
SELECT DISTINCT user_id, movie_id, rating, ts_epoch FROM ratings
