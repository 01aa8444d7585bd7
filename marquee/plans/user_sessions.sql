-- Rating sessions per user over the whole table: runs whose consecutive times are at most 1800 seconds apart.
WITH timed AS (
  SELECT user_id, ts_epoch FROM ratings WHERE user_id IS NOT NULL AND ts_epoch IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN ts_epoch - lag(ts_epoch) OVER (PARTITION BY user_id ORDER BY ts_epoch) <= 1800
                 THEN 0 ELSE 1 END AS starts
  FROM timed),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts_epoch ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged)
SELECT user_id, make_timestamp(min(ts_epoch) * 1000000) AS session_start,
       make_timestamp(max(ts_epoch) * 1000000) AS session_end, count(*) AS n_ratings
FROM numbered GROUP BY user_id, session
