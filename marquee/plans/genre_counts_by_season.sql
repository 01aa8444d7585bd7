-- Joined ratings per season and listed genre, UTC.
WITH joined AS (
  SELECT r.*, m.genres
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
pieces AS (
  SELECT CASE WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 3 AND 5 THEN 'Spring'
              WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 6 AND 8 THEN 'Summer'
              WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 9 AND 11 THEN 'Autumn'
              ELSE 'Winter' END AS season,
         unnest(string_split(genres, '|')) AS genre
  FROM joined WHERE genres IS NOT NULL)
SELECT season, genre, count(*) AS n_ratings
FROM pieces
WHERE genre IN ('Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama',
                'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War',
                'Western')
GROUP BY season, genre
