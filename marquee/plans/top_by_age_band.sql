-- The 10 most-rated movies among joined ratings in one segment: age band code 18.
WITH joined AS (
  SELECT r.*, u.gender, u.age_code, u.occupation_code, m.title
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
counts AS (
  SELECT movie_id, title, count(*) AS n_ratings FROM joined
  WHERE age_code = 18
  GROUP BY movie_id, title)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position,
       movie_id, title, n_ratings
FROM counts
QUALIFY position <= 10
