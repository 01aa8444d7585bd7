WITH copies AS (
    SELECT user_id, movie_id, rating, ts_epoch, delivered_on, count(*) AS n
    FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts_epoch IS NOT NULL
    GROUP BY ALL
),
firsts AS (
    SELECT *, min(delivered_on) OVER (
        PARTITION BY user_id, movie_id, rating, ts_epoch ORDER BY delivered_on
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND CURRENT ROW
    ) AS first_sent_on
    FROM copies
)
SELECT user_id, movie_id, rating, ts_epoch, delivered_on AS resent_on, first_sent_on::DATE AS first_sent_on,
       n - (first_sent_on = delivered_on)::INTEGER AS n_resent
FROM firsts
WHERE n_resent > 0
