-- Users rows per (attribute, value) outside the known values.
SELECT 'gender' AS attribute, gender AS value, count(*) AS n_rows FROM users
WHERE gender IS NULL OR gender NOT IN ('M', 'F') GROUP BY gender
UNION ALL
SELECT 'age_code', CAST(age_code AS VARCHAR), count(*) FROM users
WHERE age_code IS NULL OR age_code NOT IN (1, 18, 25, 35, 45, 50, 56) GROUP BY age_code
UNION ALL
SELECT 'occupation_code', CAST(occupation_code AS VARCHAR), count(*) FROM users
WHERE occupation_code IS NULL OR occupation_code NOT BETWEEN 0 AND 20 GROUP BY occupation_code
