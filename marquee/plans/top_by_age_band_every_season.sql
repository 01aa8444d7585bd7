-- The 10 most-rated movies for every (age band code, UTC season) pair present.
WITH joined AS (
  SELECT u.age_code, r.movie_id, m.title,
         CASE WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 3 AND 5 THEN 'Spring'
              WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 6 AND 8 THEN 'Summer'
              WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 9 AND 11 THEN 'Autumn'
              ELSE 'Winter' END AS season
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
  WHERE u.age_code IS NOT NULL),
counts AS (
  SELECT age_code, season, movie_id, title, count(*) AS n_ratings FROM joined
  GROUP BY age_code, season, movie_id, title)
SELECT age_code, season,
       CAST(row_number() OVER (PARTITION BY age_code, season
                               ORDER BY n_ratings DESC, title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position,
       movie_id, title, n_ratings
FROM counts QUALIFY position <= 10
