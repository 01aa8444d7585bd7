-- Connected users (through movies both rated), labelled by the least user id of their component.
WITH RECURSIVE edges AS (
  SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
labels(user_id, label) USING KEY (user_id) AS (
  SELECT DISTINCT user_id, user_id FROM ratings WHERE user_id IS NOT NULL
  UNION
  SELECT e1.user_id, min(l.label) AS label
  FROM labels l JOIN edges e2 ON l.user_id = e2.user_id JOIN edges e1 ON e1.movie_id = e2.movie_id
  JOIN recurring.labels cur ON cur.user_id = e1.user_id
  GROUP BY e1.user_id, cur.label
  HAVING min(l.label) < cur.label)
SELECT user_id, label AS component_id FROM labels
