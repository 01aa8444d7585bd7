-- Best-rated movies with more than 500 joined scores within each age band code.
WITH joined AS (
  SELECT r.movie_id, r.rating, u.age_code, m.title
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
  WHERE u.age_code IS NOT NULL),
stats AS (
  SELECT age_code, movie_id, title, count(rating) AS n_ratings, printf('%.2f', avg(rating)) AS avg_rating
  FROM joined GROUP BY age_code, movie_id, title HAVING count(rating) > 500)
SELECT age_code,
       CASE age_code WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34' WHEN 35 THEN '35-44'
         WHEN 45 THEN '45-49' WHEN 50 THEN '50-55' WHEN 56 THEN '56+'
         ELSE 'Unknown Age Range ' || CAST(age_code AS VARCHAR) END AS age_band,
       CAST(row_number() OVER (PARTITION BY age_code ORDER BY CAST(avg_rating AS DOUBLE) DESC, n_ratings DESC,
                               title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position,
       movie_id, title, avg_rating, n_ratings
FROM stats QUALIFY position <= 10
