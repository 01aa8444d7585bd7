-- Per movie, counts and mean scores from users of gender M and of gender F.
WITH joined AS (
  SELECT r.*, u.gender, u.age_code, u.occupation_code, u.zip, m.title, m.genres
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id)
SELECT movie_id, title,
       count(*) FILTER (WHERE gender = 'M') AS n_male,
       count(*) FILTER (WHERE gender = 'F') AS n_female,
       avg(rating) FILTER (WHERE gender = 'M') AS mean_male,
       avg(rating) FILTER (WHERE gender = 'F') AS mean_female
FROM joined WHERE gender IN ('M', 'F')
GROUP BY movie_id, title
