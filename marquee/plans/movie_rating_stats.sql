-- Rows, scores and mean per rated (movie_id, title), ratings paired with movies.
SELECT r.movie_id, m.title, count(*) AS n_rows, count(r.rating) AS n_ratings, avg(r.rating) AS mean_rating,
       printf('%.2f', avg(r.rating)) AS avg_rating
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
GROUP BY r.movie_id, m.title
