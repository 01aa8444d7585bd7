-- Movie ids carried by two or more movies rows.
SELECT movie_id, count(*) AS n_rows, count(DISTINCT (movie_id, title, genres)) AS n_distinct,
       count(DISTINCT title) AS n_titles
FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) >= 2
