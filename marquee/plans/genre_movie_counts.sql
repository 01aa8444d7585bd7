-- Joined ratings per genre piece and movie, every piece kept.
WITH joined AS (
  SELECT r.*, u.gender, u.age_code, u.occupation_code, u.zip, m.title, m.genres
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
pieces AS (
  SELECT unnest(string_split(genres, '|')) AS genre, movie_id, title FROM joined WHERE genres IS NOT NULL)
SELECT genre, movie_id, title, count(*) AS n_ratings FROM pieces GROUP BY genre, movie_id, title
