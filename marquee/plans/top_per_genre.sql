-- Movies ranked 10 or better by joined-rating count within each of the 18 genres, ties kept.
WITH joined AS (
  SELECT r.movie_id, m.title, m.genres
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
pieces AS (
  SELECT unnest(string_split(genres, '|')) AS genre, movie_id, title FROM joined WHERE genres IS NOT NULL),
counts AS (
  SELECT genre, movie_id, title, count(*) AS n_ratings FROM pieces GROUP BY genre, movie_id, title)
SELECT CAST(rank() OVER (PARTITION BY genre ORDER BY n_ratings DESC) AS INTEGER) AS rank,
       genre, movie_id, title, n_ratings
FROM counts
WHERE genre IN ('Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama',
                'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War',
                'Western')
QUALIFY rank <= 10
