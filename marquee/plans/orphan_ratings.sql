-- Ratings rows whose user or movie is missing from the dimension tables.
WITH flagged AS (
  SELECT r.*,
         NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) AS no_user,
         NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id) AS no_movie
  FROM ratings r)
SELECT user_id, movie_id, rating, ts_epoch,
       CASE WHEN no_user AND no_movie THEN 'both' WHEN no_user THEN 'user' ELSE 'movie' END AS missing
FROM flagged WHERE no_user OR no_movie
