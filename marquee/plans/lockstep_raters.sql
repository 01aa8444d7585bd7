WITH given AS (
    SELECT DISTINCT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts_epoch IS NOT NULL
)
SELECT a.user_id, b.user_id AS other_user_id, count(DISTINCT a.movie_id) AS n_movies
FROM given a JOIN given b
  ON a.movie_id = b.movie_id AND a.rating = b.rating AND a.user_id < b.user_id
 AND b.ts_epoch BETWEEN a.ts_epoch - 300 AND a.ts_epoch + 300
GROUP BY ALL
HAVING n_movies >= 3
