-- The latest rating per (user, movie); ties on time go to the higher score.
SELECT user_id, movie_id, rating, ts_epoch, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY ts_epoch DESC NULLS LAST, rating DESC NULLS LAST) AS rn,
            count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions
  FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
WHERE rn = 1
