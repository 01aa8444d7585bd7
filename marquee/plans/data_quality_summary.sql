-- Counts of every known defect across the four tables.
WITH checked AS (
  SELECT path, line_no, line, f,
         CASE WHEN regexp_matches(body, '^\s*$') THEN 'blank'
              WHEN len(f) <> 5 THEN 'field_count'
              WHEN (f[1] <> '' AND NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) OR (f[3] <> '' AND NOT (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)) OR (f[4] <> '' AND NOT (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)) THEN 'bad_integer' END AS reason
  FROM (SELECT path, line_no, line, body, string_split(body, '::') AS f
        FROM (SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS body FROM landing_lines
              WHERE suffix(path, '/users.dat')))
  UNION ALL
  SELECT path, line_no, line, f,
         CASE WHEN regexp_matches(body, '^\s*$') THEN 'blank'
              WHEN len(f) <> 3 THEN 'field_count'
              WHEN (f[1] <> '' AND NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) THEN 'bad_integer' END AS reason
  FROM (SELECT path, line_no, line, body, string_split(body, '::') AS f
        FROM (SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS body FROM landing_lines
              WHERE suffix(path, '/movies.dat')))
  UNION ALL
  SELECT path, line_no, line, f,
         CASE WHEN regexp_matches(body, '^\s*$') THEN 'blank'
              WHEN len(f) <> 4 THEN 'field_count'
              WHEN (f[1] <> '' AND NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) OR (f[2] <> '' AND NOT (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)) OR (f[3] <> '' AND NOT (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)) OR (f[4] <> '' AND NOT (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)) THEN 'bad_integer' END AS reason
  FROM (SELECT path, line_no, line, body, string_split(body, '::') AS f
        FROM (SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS body FROM landing_lines
              WHERE suffix(path, '/ratings.dat')))),
flags AS (
  SELECT r.*,
         NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) AS orphan_user,
         NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id) AS orphan_movie
  FROM ratings r),
user_keys AS (SELECT user_id, count(*) AS n FROM users WHERE user_id IS NOT NULL GROUP BY user_id),
movie_keys AS (SELECT movie_id, count(*) AS n FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT 'ratings' AS table_name, 'rows' AS "check", count(*) AS n FROM ratings
UNION ALL SELECT 'ratings', 'repeated_rows',
  (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'ratings', 'orphan_user', count(*) FILTER (WHERE orphan_user) FROM flags
UNION ALL SELECT 'ratings', 'orphan_movie', count(*) FILTER (WHERE orphan_movie) FROM flags
UNION ALL SELECT 'ratings', 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'out_of_range_rating', count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) FROM ratings
UNION ALL SELECT 'ratings', 'null_ts', count(*) FILTER (WHERE ts_epoch IS NULL) FROM ratings
UNION ALL SELECT 'users', 'rows', count(*) FROM users
UNION ALL SELECT 'users', 'null_key', count(*) FILTER (WHERE user_id IS NULL) FROM users
UNION ALL SELECT 'users', 'shared_key', coalesce(sum(n) FILTER (WHERE n >= 2), 0) FROM user_keys
UNION ALL SELECT 'movies', 'rows', count(*) FROM movies
UNION ALL SELECT 'movies', 'null_key', count(*) FILTER (WHERE movie_id IS NULL) FROM movies
UNION ALL SELECT 'movies', 'shared_key', coalesce(sum(n) FILTER (WHERE n >= 2), 0) FROM movie_keys
UNION ALL SELECT 'movies', 'null_genres', count(*) FILTER (WHERE genres IS NULL) FROM movies
UNION ALL SELECT 'landing_lines', 'rows', count(*) FROM landing_lines
UNION ALL SELECT 'landing_lines', 'rejected', count(*) FILTER (WHERE reason IS NOT NULL) FROM checked
