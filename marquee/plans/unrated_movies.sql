-- Distinct catalogue rows whose movie_id no rating refers to.
SELECT DISTINCT movie_id, title, genres FROM movies m
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
