-- Ratings rows per season, all years pooled, UTC; a null time is Winter.
SELECT CASE WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 3 AND 5 THEN 'Spring'
              WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 6 AND 8 THEN 'Summer'
              WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 9 AND 11 THEN 'Autumn'
              ELSE 'Winter' END AS season, count(*) AS n_ratings FROM ratings GROUP BY ALL
