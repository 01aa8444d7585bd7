-- Typed rows of accepted delivered ratings.dat lines.
WITH checked AS (
  SELECT path, line_no, line, f,
         CASE WHEN regexp_matches(body, '^\s*$') THEN 'blank'
              WHEN len(f) <> 4 THEN 'field_count'
              WHEN (f[1] <> '' AND NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) OR (f[2] <> '' AND NOT (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)) OR (f[3] <> '' AND NOT (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)) OR (f[4] <> '' AND NOT (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)) THEN 'bad_integer' END AS reason
  FROM (SELECT path, line_no, line, body, string_split(body, '::') AS f
        FROM (SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS body FROM landing_lines
              WHERE suffix(path, '/ratings.dat'))))
SELECT path, line_no, CAST(nullif(f[1], '') AS BIGINT) AS user_id, CAST(nullif(f[2], '') AS BIGINT) AS movie_id, CAST(nullif(f[3], '') AS INTEGER) AS rating, CAST(nullif(f[4], '') AS BIGINT) AS ts_epoch
FROM checked WHERE reason IS NULL
