-- The 10 movies with the most ratings rows.
WITH per_movie AS (SELECT movie_id, count(*) AS n_ratings FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id ASC) AS INTEGER) AS position, movie_id, n_ratings
FROM per_movie QUALIFY position <= 10
