WITH timed AS (
    SELECT *, coalesce(month(make_timestamp(ts_epoch * 1000000)), 12) AS month FROM ratings
),
joined AS (
    SELECT r.user_id, r.rating, u.age_code, u.gender, u.occupation_code,
           CASE WHEN month BETWEEN 3 AND 5 THEN 'Spring' WHEN month BETWEEN 6 AND 8 THEN 'Summer'
                WHEN month BETWEEN 9 AND 11 THEN 'Autumn' ELSE 'Winter' END AS season
    FROM timed r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
)
SELECT concat_ws(',', CASE WHEN grouping(age_code) = 0 THEN 'age_code' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(occupation_code) = 0 THEN 'occupation_code' END,
                 CASE WHEN grouping(season) = 0 THEN 'season' END) AS grouped_by,
       age_code, gender, occupation_code, season,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM joined
GROUP BY CUBE (age_code, gender, occupation_code, season)
