-- Ten movies per delivery day by ratings that count half as much after every seven days.
WITH days AS (SELECT DISTINCT delivered_on AS day FROM rating_feed),
scores AS (
  SELECT day, movie_id, sum(pow(0.5, (day - delivered_on) / 7.0)) AS score
  FROM days JOIN rating_feed ON delivered_on <= day
  WHERE movie_id IS NOT NULL
  GROUP BY day, movie_id)
SELECT day AS delivered_on,
       CAST(row_number() OVER (PARTITION BY day ORDER BY round(ln(score), 9) DESC, movie_id) AS INTEGER) AS position,
       movie_id, score
FROM scores QUALIFY position <= 10
ORDER BY delivered_on, position
