-- The six reports with k=10 as one table labelled by output folder name.
WITH joined AS (
  SELECT r.*, u.gender, u.age_code, u.occupation_code, m.title, m.genres
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
stats AS (
  SELECT r.movie_id, m.title, count(r.rating) AS n_ratings, avg(r.rating) AS mean_rating
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  GROUP BY r.movie_id, m.title),
best AS (
  SELECT movie_id, title, printf('%.2f', mean_rating) AS avg_rating, n_ratings
  FROM stats WHERE n_ratings > 500),
best_ranked AS (
  SELECT 'top_movies_all_time_output' AS output,
         CAST(row_number() OVER (ORDER BY CAST(avg_rating AS DOUBLE) DESC, n_ratings DESC,
                                          title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position,
         CAST(NULL AS INTEGER) AS rank, movie_id, title, avg_rating, n_ratings
  FROM best QUALIFY position <= 10),
seasoned AS (
  SELECT *, CASE WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 3 AND 5 THEN 'Spring'
                 WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 6 AND 8 THEN 'Summer'
                 WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 9 AND 11 THEN 'Autumn'
                 ELSE 'Winter' END AS season
  FROM joined),
segments AS (
  SELECT 'top_movies_age_group_output' AS output, movie_id, title, count(*) AS n_ratings
  FROM seasoned WHERE age_code = 18 GROUP BY movie_id, title
  UNION ALL
  SELECT 'top_movies_season_output', movie_id, title, count(*) FROM seasoned WHERE season = 'Spring'
  GROUP BY movie_id, title
  UNION ALL
  SELECT 'top_movies_occupation_output', movie_id, title, count(*) FROM seasoned WHERE occupation_code = 7
  GROUP BY movie_id, title
  UNION ALL
  SELECT 'top_movies_male_output', movie_id, title, count(*) FROM seasoned WHERE gender = 'M'
  GROUP BY movie_id, title
  UNION ALL
  SELECT 'top_movies_female_output', movie_id, title, count(*) FROM seasoned WHERE gender = 'F'
  GROUP BY movie_id, title),
segments_ranked AS (
  SELECT output,
         CAST(row_number() OVER (PARTITION BY output ORDER BY n_ratings DESC, title ASC NULLS FIRST, movie_id ASC)
              AS INTEGER) AS position,
         CAST(NULL AS INTEGER) AS rank, movie_id, title, CAST(NULL AS VARCHAR) AS avg_rating, n_ratings
  FROM segments QUALIFY position <= 10),
pieces AS (
  SELECT unnest(string_split(genres, '|')) AS genre, movie_id, title FROM joined WHERE genres IS NOT NULL),
genre_counts AS (
  SELECT genre, movie_id, title, count(*) AS n_ratings FROM pieces
  WHERE genre IN ('Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama',
                  'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War',
                  'Western')
  GROUP BY genre, movie_id, title),
genres_ranked AS (
  SELECT 'top_movies_genre_output_' || genre AS output, CAST(NULL AS INTEGER) AS position,
         CAST(rank() OVER (PARTITION BY genre ORDER BY n_ratings DESC) AS INTEGER) AS rank,
         movie_id, title, CAST(NULL AS VARCHAR) AS avg_rating, n_ratings
  FROM genre_counts QUALIFY rank <= 10)
SELECT * FROM best_ranked
UNION ALL SELECT * FROM segments_ranked
UNION ALL SELECT * FROM genres_ranked
