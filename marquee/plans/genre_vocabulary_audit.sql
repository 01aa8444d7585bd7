-- Genre pieces outside the 18 listed genres, with the movies rows holding them.
WITH numbered AS (
  SELECT row_number() OVER () AS rid, genres FROM movies WHERE genres IS NOT NULL),
pieces AS (
  SELECT rid, unnest(string_split(genres, '|')) AS genre FROM numbered),
distinct_pieces AS (
  SELECT DISTINCT rid, genre FROM pieces)
SELECT genre, count(*) AS n_movies FROM distinct_pieces
WHERE genre NOT IN ('Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama',
                    'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War',
                    'Western')
GROUP BY genre
