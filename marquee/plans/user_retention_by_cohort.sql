-- Per cohort (UTC month of a user's first rating) and later month: users still rating, and the cohort's size.
WITH months AS (
  SELECT DISTINCT user_id, date_trunc('month', make_timestamp(ts_epoch * 1000000)) AS month
  FROM ratings WHERE user_id IS NOT NULL AND ts_epoch IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS n_cohort FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       count(*) AS n_users, any_value(n_cohort) AS n_cohort
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later
