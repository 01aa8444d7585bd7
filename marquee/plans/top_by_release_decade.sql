-- The 10 most-rated movies per release decade from a final '(YYYY)' in the trimmed title.
WITH joined AS (
  SELECT r.*, u.gender, u.age_code, u.occupation_code, u.zip, m.title, m.genres
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
dated AS (
  SELECT *, CAST(regexp_extract(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\((\d{4})\)$', 1) AS VARCHAR) AS y
  FROM joined),
counts AS (
  SELECT CAST(floor(CAST(y AS INTEGER) / 10) * 10 AS INTEGER) AS decade, movie_id, title, count(*) AS n_ratings
  FROM dated WHERE y <> '' GROUP BY ALL)
SELECT decade, CAST(row_number() OVER (PARTITION BY decade ORDER BY n_ratings DESC, title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position, movie_id, title, n_ratings
FROM counts QUALIFY position <= 10
