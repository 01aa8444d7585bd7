-- Ratings per season (UTC, null time is Winter) and movie.
SELECT CASE WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 3 AND 5 THEN 'Spring'
            WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 9 AND 11 THEN 'Autumn'
            ELSE 'Winter' END AS season,
       movie_id, count(*) AS n_ratings
FROM ratings WHERE movie_id IS NOT NULL
GROUP BY ALL
