-- The 10 movies with the highest lift in each audience segment, among movies with more than 500 joined ratings.
WITH joined AS (
  SELECT r.movie_id, m.title, u.gender, u.age_code, u.occupation_code
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id),
pieces AS (
  SELECT movie_id, title, 'gender' AS attribute, gender AS value FROM joined
  UNION ALL SELECT movie_id, title, 'age_code', CAST(age_code AS VARCHAR) FROM joined
  UNION ALL SELECT movie_id, title, 'occupation_code', CAST(occupation_code AS VARCHAR) FROM joined),
per_movie AS (SELECT movie_id, title, count(*) AS n_movie FROM joined GROUP BY movie_id, title HAVING count(*) > 500),
per_segment AS (SELECT attribute, value, count(*) AS n_value FROM pieces GROUP BY attribute, value),
counts AS (
  SELECT attribute, value, movie_id, title, count(*) AS n_segment FROM pieces WHERE value IS NOT NULL
  GROUP BY attribute, value, movie_id, title)
SELECT c.attribute, c.value,
       CAST(row_number() OVER (PARTITION BY c.attribute, c.value
                               ORDER BY n_segment / n_movie DESC, n_segment DESC, c.title ASC NULLS FIRST,
                                        c.movie_id ASC) AS INTEGER) AS position,
       c.movie_id, c.title, n_segment, (n_segment / n_movie) / (n_value / (SELECT count(*) FROM joined)) AS lift
FROM counts c
JOIN per_movie m ON c.movie_id = m.movie_id AND c.title IS NOT DISTINCT FROM m.title
JOIN per_segment s ON c.attribute = s.attribute AND c.value = s.value
QUALIFY position <= 10
