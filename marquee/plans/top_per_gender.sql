-- The 10 most-rated movies for gender exactly 'M' and exactly 'F'.
WITH joined AS (
  SELECT r.*, u.gender, m.title
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
counts AS (
  SELECT gender, movie_id, title, count(*) AS n_ratings FROM joined
  WHERE gender IN ('M', 'F')
  GROUP BY gender, movie_id, title)
SELECT gender,
       CAST(row_number() OVER (PARTITION BY gender ORDER BY n_ratings DESC, title ASC NULLS FIRST, movie_id ASC)
            AS INTEGER) AS position,
       movie_id, title, n_ratings
FROM counts
QUALIFY position <= 10
