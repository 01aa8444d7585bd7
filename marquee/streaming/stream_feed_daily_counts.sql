WITH timed AS (
    SELECT delivered_on, movie_id, least(ts_epoch, epoch(delivered_on)::BIGINT + 86399) AS made
    FROM rating_feed
    WHERE movie_id IS NOT NULL AND ts_epoch IS NOT NULL
)
SELECT make_timestamp((made // 86400) * 86400000000) AS day, movie_id, count(*) AS n_ratings
FROM timed
WHERE made >= epoch(delivered_on)::BIGINT - 7 * 86400
GROUP BY ALL
