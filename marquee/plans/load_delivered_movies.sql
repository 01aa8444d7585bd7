-- Typed rows of accepted delivered movies.dat lines.
WITH checked AS (
  SELECT path, line_no, line, f,
         CASE WHEN regexp_matches(body, '^\s*$') THEN 'blank'
              WHEN len(f) <> 3 THEN 'field_count'
              WHEN (f[1] <> '' AND NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) THEN 'bad_integer' END AS reason
  FROM (SELECT path, line_no, line, body, string_split(body, '::') AS f
        FROM (SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS body FROM landing_lines
              WHERE suffix(path, '/movies.dat'))))
SELECT path, line_no, CAST(nullif(f[1], '') AS BIGINT) AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres
FROM checked WHERE reason IS NULL
