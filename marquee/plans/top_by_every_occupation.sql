-- The 10 most-rated movies for every occupation code present, with its label.
WITH joined AS (
  SELECT r.*, u.gender, u.age_code, u.occupation_code, u.zip, m.title, m.genres
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
counts AS (
  SELECT occupation_code, movie_id, title, count(*) AS n_ratings FROM joined WHERE occupation_code IS NOT NULL
  GROUP BY occupation_code, movie_id, title)
SELECT occupation_code, CASE occupation_code WHEN 0 THEN 'other or not specified' WHEN 1 THEN 'academic/educator' WHEN 2 THEN 'artist'
       WHEN 3 THEN 'clerical/admin' WHEN 4 THEN 'college/grad student' WHEN 5 THEN 'customer service'
       WHEN 6 THEN 'doctor/health care' WHEN 7 THEN 'executive/managerial' WHEN 8 THEN 'farmer'
       WHEN 9 THEN 'homemaker' WHEN 10 THEN 'K-12 student' WHEN 11 THEN 'lawyer' WHEN 12 THEN 'programmer'
       WHEN 13 THEN 'retired' WHEN 14 THEN 'sales/marketing' WHEN 15 THEN 'scientist' WHEN 16 THEN 'self-employed'
       WHEN 17 THEN 'technician/engineer' WHEN 18 THEN 'tradesman/craftsman' WHEN 19 THEN 'unemployed'
       WHEN 20 THEN 'writer' ELSE 'Unknown Occupation ' || CAST(occupation_code AS VARCHAR) END AS occupation,
       CAST(row_number() OVER (PARTITION BY occupation_code ORDER BY n_ratings DESC, title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position, movie_id, title, n_ratings
FROM counts QUALIFY position <= 10
