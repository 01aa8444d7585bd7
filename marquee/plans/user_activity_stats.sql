-- Per user: rows, scores, mean score, distinct movies, first and last rating time.
SELECT user_id, count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       count(DISTINCT movie_id) AS n_movies, min(ts_epoch) AS first_ts, max(ts_epoch) AS last_ts
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
