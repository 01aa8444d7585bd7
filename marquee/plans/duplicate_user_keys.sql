-- User ids carried by two or more users rows.
SELECT user_id, count(*) AS n_rows,
       count(DISTINCT (user_id, gender, age_code, occupation_code, zip)) AS n_distinct
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
