-- The report suite for every delivered folder, labelled by folder.
WITH typed_ratings AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, CAST(nullif(f[1], '') AS BIGINT) AS user_id, CAST(nullif(f[2], '') AS BIGINT) AS movie_id, CAST(nullif(f[3], '') AS INTEGER) AS rating, CAST(nullif(f[4], '') AS BIGINT) AS ts_epoch
  FROM (SELECT path, line_no, line, f,
         CASE WHEN regexp_matches(body, '^\s*$') THEN 'blank'
              WHEN len(f) <> 4 THEN 'field_count'
              WHEN (f[1] <> '' AND NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) OR (f[2] <> '' AND NOT (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)) OR (f[3] <> '' AND NOT (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)) OR (f[4] <> '' AND NOT (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)) THEN 'bad_integer' END AS reason
  FROM (SELECT path, line_no, line, body, string_split(body, '::') AS f
        FROM (SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS body FROM landing_lines
              WHERE suffix(path, '/ratings.dat')))) WHERE reason IS NULL),
typed_users AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, CAST(nullif(f[1], '') AS BIGINT) AS user_id, nullif(f[2], '') AS gender, CAST(nullif(f[3], '') AS INTEGER) AS age_code, CAST(nullif(f[4], '') AS INTEGER) AS occupation_code, nullif(f[5], '') AS zip
  FROM (SELECT path, line_no, line, f,
         CASE WHEN regexp_matches(body, '^\s*$') THEN 'blank'
              WHEN len(f) <> 5 THEN 'field_count'
              WHEN (f[1] <> '' AND NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) OR (f[3] <> '' AND NOT (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)) OR (f[4] <> '' AND NOT (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)) THEN 'bad_integer' END AS reason
  FROM (SELECT path, line_no, line, body, string_split(body, '::') AS f
        FROM (SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS body FROM landing_lines
              WHERE suffix(path, '/users.dat')))) WHERE reason IS NULL),
typed_movies AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, CAST(nullif(f[1], '') AS BIGINT) AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres
  FROM (SELECT path, line_no, line, f,
         CASE WHEN regexp_matches(body, '^\s*$') THEN 'blank'
              WHEN len(f) <> 3 THEN 'field_count'
              WHEN (f[1] <> '' AND NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) THEN 'bad_integer' END AS reason
  FROM (SELECT path, line_no, line, body, string_split(body, '::') AS f
        FROM (SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS body FROM landing_lines
              WHERE suffix(path, '/movies.dat')))) WHERE reason IS NULL),
joined AS (
  SELECT r.*, u.gender, u.age_code, u.occupation_code, m.title, m.genres
  FROM typed_ratings r JOIN typed_users u ON r.folder = u.folder AND r.user_id = u.user_id
  JOIN typed_movies m ON r.folder = m.folder AND r.movie_id = m.movie_id),
stats AS (
  SELECT r.folder, r.movie_id, m.title, count(r.rating) AS n_ratings, avg(r.rating) AS mean_rating
  FROM typed_ratings r JOIN typed_movies m ON r.folder = m.folder AND r.movie_id = m.movie_id
  GROUP BY r.folder, r.movie_id, m.title),
best AS (
  SELECT folder, movie_id, title, printf('%.2f', mean_rating) AS avg_rating, n_ratings
  FROM stats WHERE n_ratings > 500),
best_ranked AS (
  SELECT folder, 'top_movies_all_time_output' AS output,
         CAST(row_number() OVER (PARTITION BY folder ORDER BY CAST(avg_rating AS DOUBLE) DESC, n_ratings DESC,
                                          title ASC NULLS FIRST, movie_id ASC) AS INTEGER) AS position,
         CAST(NULL AS INTEGER) AS rank, movie_id, title, avg_rating, n_ratings
  FROM best QUALIFY position <= 10),
seasoned AS (
  SELECT *, CASE WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 3 AND 5 THEN 'Spring'
                 WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 6 AND 8 THEN 'Summer'
                 WHEN month(make_timestamp(ts_epoch * 1000000)) BETWEEN 9 AND 11 THEN 'Autumn'
                 ELSE 'Winter' END AS season
  FROM joined),
segments AS (
  SELECT folder, 'top_movies_age_group_output' AS output, movie_id, title, count(*) AS n_ratings
  FROM seasoned WHERE age_code = 18 GROUP BY folder, movie_id, title
  UNION ALL
  SELECT folder, 'top_movies_season_output', movie_id, title, count(*) FROM seasoned WHERE season = 'Spring'
  GROUP BY folder, movie_id, title
  UNION ALL
  SELECT folder, 'top_movies_occupation_output', movie_id, title, count(*) FROM seasoned WHERE occupation_code = 7
  GROUP BY folder, movie_id, title
  UNION ALL
  SELECT folder, 'top_movies_male_output', movie_id, title, count(*) FROM seasoned WHERE gender = 'M'
  GROUP BY folder, movie_id, title
  UNION ALL
  SELECT folder, 'top_movies_female_output', movie_id, title, count(*) FROM seasoned WHERE gender = 'F'
  GROUP BY folder, movie_id, title),
segments_ranked AS (
  SELECT folder, output,
         CAST(row_number() OVER (PARTITION BY folder, output ORDER BY n_ratings DESC, title ASC NULLS FIRST, movie_id ASC)
              AS INTEGER) AS position,
         CAST(NULL AS INTEGER) AS rank, movie_id, title, CAST(NULL AS VARCHAR) AS avg_rating, n_ratings
  FROM segments QUALIFY position <= 10),
pieces AS (
  SELECT folder, unnest(string_split(genres, '|')) AS genre, movie_id, title FROM joined WHERE genres IS NOT NULL),
genre_counts AS (
  SELECT folder, genre, movie_id, title, count(*) AS n_ratings FROM pieces
  WHERE genre IN ('Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama',
                  'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War',
                  'Western')
  GROUP BY folder, genre, movie_id, title),
genres_ranked AS (
  SELECT folder, 'top_movies_genre_output_' || genre AS output, CAST(NULL AS INTEGER) AS position,
         CAST(rank() OVER (PARTITION BY folder, genre ORDER BY n_ratings DESC) AS INTEGER) AS rank,
         movie_id, title, CAST(NULL AS VARCHAR) AS avg_rating, n_ratings
  FROM genre_counts QUALIFY rank <= 10)
SELECT * FROM best_ranked
UNION ALL SELECT * FROM segments_ranked
UNION ALL SELECT * FROM genres_ranked
