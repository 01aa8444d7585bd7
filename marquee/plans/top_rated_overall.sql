-- Best-rated movies with more than 500 scores: ratings paired with movies only.
WITH stats AS (
  SELECT r.movie_id, m.title, count(r.rating) AS n_ratings, avg(r.rating) AS mean_rating
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  GROUP BY r.movie_id, m.title),
eligible AS (
  SELECT movie_id, title, printf('%.2f', mean_rating) AS avg_rating, n_ratings
  FROM stats WHERE n_ratings > 500)
SELECT CAST(row_number() OVER (ORDER BY CAST(avg_rating AS DOUBLE) DESC, n_ratings DESC,
                                        title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position,
       movie_id, title, avg_rating, n_ratings
FROM eligible
QUALIFY position <= 10
