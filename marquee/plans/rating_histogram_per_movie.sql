-- Per movie: scores of each star, out-of-range and missing scores.
SELECT movie_id,
       count(*) FILTER (WHERE rating = 1) AS n1, count(*) FILTER (WHERE rating = 2) AS n2,
       count(*) FILTER (WHERE rating = 3) AS n3, count(*) FILTER (WHERE rating = 4) AS n4,
       count(*) FILTER (WHERE rating = 5) AS n5,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) AS n_other,
       count(*) FILTER (WHERE rating IS NULL) AS n_null
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
