-- Within each listed genre, the 10 best-rated movies having more than 500 scores.
WITH paired AS (
  SELECT r.movie_id, r.rating, m.title, m.genres FROM ratings r JOIN movies m ON r.movie_id = m.movie_id),
pieces AS (
  SELECT unnest(string_split(genres, '|')) AS genre, movie_id, title, rating FROM paired WHERE genres IS NOT NULL),
stats AS (
  SELECT genre, movie_id, title, count(rating) AS n_ratings, avg(rating) AS mean_rating
  FROM pieces WHERE genre IN ('Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama',
                  'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War',
                  'Western')
  GROUP BY genre, movie_id, title),
eligible AS (
  SELECT genre, movie_id, title, printf('%.2f', mean_rating) AS avg_rating, n_ratings FROM stats WHERE n_ratings > 500)
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY CAST(avg_rating AS DOUBLE) DESC, n_ratings DESC,
                                                    title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position,
       movie_id, title, avg_rating, n_ratings
FROM eligible QUALIFY position <= 10
