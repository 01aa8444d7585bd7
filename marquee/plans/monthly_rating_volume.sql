-- Per UTC calendar month: rows, distinct users, distinct movies and mean score.
SELECT date_trunc('month', make_timestamp(ts_epoch * 1000000)) AS month_start, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM ratings WHERE ts_epoch IS NOT NULL GROUP BY ALL
