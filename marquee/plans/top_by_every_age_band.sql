-- The 10 most-rated movies for every age band code present, with its label.
WITH joined AS (
  SELECT r.*, u.gender, u.age_code, u.occupation_code, u.zip, m.title, m.genres
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
counts AS (
  SELECT age_code, movie_id, title, count(*) AS n_ratings FROM joined WHERE age_code IS NOT NULL
  GROUP BY age_code, movie_id, title)
SELECT age_code, CASE age_code WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34' WHEN 35 THEN '35-44'
       WHEN 45 THEN '45-49' WHEN 50 THEN '50-55' WHEN 56 THEN '56+'
       ELSE 'Unknown Age Range ' || CAST(age_code AS VARCHAR) END AS age_band,
       CAST(row_number() OVER (PARTITION BY age_code ORDER BY n_ratings DESC, title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position, movie_id, title, n_ratings
FROM counts QUALIFY position <= 10
