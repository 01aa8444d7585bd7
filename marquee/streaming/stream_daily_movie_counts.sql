-- Ratings per movie and UTC calendar day, no row dropped for lateness.
SELECT make_timestamp(CAST(floor(ts_epoch / 86400) AS BIGINT) * 86400 * 1000000) AS window_start,
       make_timestamp((CAST(floor(ts_epoch / 86400) AS BIGINT) + 1) * 86400 * 1000000) AS window_end,
       movie_id, count(*) AS n_ratings
FROM ratings WHERE ts_epoch IS NOT NULL AND movie_id IS NOT NULL
GROUP BY ALL
