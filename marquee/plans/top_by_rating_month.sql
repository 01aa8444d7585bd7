-- The 10 most-rated movies in each UTC calendar month of rating time.
WITH joined AS (
  SELECT r.*, u.gender, u.age_code, u.occupation_code, u.zip, m.title, m.genres
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
counts AS (
  SELECT date_trunc('month', make_timestamp(ts_epoch * 1000000)) AS month_start, movie_id, title,
         count(*) AS n_ratings
  FROM joined WHERE ts_epoch IS NOT NULL GROUP BY ALL)
SELECT month_start, CAST(row_number() OVER (PARTITION BY month_start ORDER BY n_ratings DESC, title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position, movie_id, title, n_ratings
FROM counts QUALIFY position <= 10
