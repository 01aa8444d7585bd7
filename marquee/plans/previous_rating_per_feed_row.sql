WITH scored AS (
    SELECT user_id, movie_id, rating, ts_epoch FROM ratings WHERE rating IS NOT NULL
    UNION ALL
    SELECT user_id, movie_id, rating, ts_epoch FROM rating_feed WHERE rating IS NOT NULL
),
latest AS (
    SELECT user_id, movie_id, ts_epoch, max(rating) AS rating FROM scored GROUP BY ALL
),
feed AS (
    SELECT *, row_number() OVER () AS row_no FROM rating_feed
)
SELECT any_value(f.delivered_on) AS delivered_on, any_value(f.user_id) AS user_id, any_value(f.movie_id) AS movie_id,
       any_value(f.rating) AS rating, any_value(f.ts_epoch) AS ts_epoch,
       max_by(l.rating, l.ts_epoch) AS previous_rating, max(l.ts_epoch) AS previous_ts
FROM feed f
LEFT JOIN latest l ON l.user_id = f.user_id AND l.movie_id = f.movie_id AND l.ts_epoch < f.ts_epoch
GROUP BY f.row_no
