-- The 10 most-rated movies in each UTC calendar year of rating time.
WITH joined AS (
  SELECT r.movie_id, r.ts_epoch, m.title
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.ts_epoch IS NOT NULL),
counts AS (
  SELECT CAST(year(make_timestamp(ts_epoch * 1000000)) AS INTEGER) AS year, movie_id, title, count(*) AS n_ratings
  FROM joined GROUP BY ALL)
SELECT year,
       CAST(row_number() OVER (PARTITION BY year ORDER BY n_ratings DESC, title ASC NULLS FIRST, movie_id ASC)
            AS INTEGER) AS position,
       movie_id, title, n_ratings
FROM counts QUALIFY position <= 10
