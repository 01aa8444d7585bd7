-- The 10 users with the most ratings rows.
WITH per_user AS (SELECT user_id, count(*) AS n_rows FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, user_id ASC) AS INTEGER) AS position, user_id, n_rows
FROM per_user QUALIFY position <= 10
