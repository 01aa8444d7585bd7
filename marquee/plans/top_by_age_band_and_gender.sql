-- The 10 most-rated movies for every (age band code, gender) pair present.
WITH joined AS (
  SELECT r.*, u.gender, u.age_code, u.occupation_code, u.zip, m.title, m.genres
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
counts AS (
  SELECT age_code, gender, movie_id, title, count(*) AS n_ratings FROM joined
  WHERE age_code IS NOT NULL AND gender IS NOT NULL
  GROUP BY age_code, gender, movie_id, title)
SELECT age_code, gender, CAST(row_number() OVER (PARTITION BY age_code, gender ORDER BY n_ratings DESC, title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position, movie_id, title, n_ratings
FROM counts QUALIFY position <= 10
