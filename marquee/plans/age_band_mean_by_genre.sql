-- Score count and mean per age band code and listed genre.
WITH joined AS (
  SELECT r.*, u.gender, u.age_code, u.occupation_code, u.zip, m.title, m.genres
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
pieces AS (
  SELECT age_code, rating, unnest(string_split(genres, '|')) AS genre FROM joined WHERE genres IS NOT NULL)
SELECT age_code, genre, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM pieces
WHERE genre IN ('Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama',
                  'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War',
                  'Western')
GROUP BY age_code, genre
