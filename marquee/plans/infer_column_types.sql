-- Inferred type of each field position of every delivered file.
WITH split AS (
  SELECT path, string_split(regexp_replace(line, '\r$', ''), '::') AS f FROM landing_lines),
widths AS (SELECT path, max(len(f)) AS width FROM split GROUP BY path),
positions AS (SELECT path, unnest(range(0, width)) AS position FROM widths),
fields AS (SELECT path, unnest(range(0, len(f))) AS position, unnest(f) AS value FROM split),
per_position AS (
  SELECT path, position, count(*) AS n_values,
         bool_and(regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL) AS is_int,
         bool_and(regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS is_bigint,
         bool_and(regexp_full_match(value, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS is_double
  FROM fields WHERE value <> '' GROUP BY path, position)
SELECT p.path, CAST(p.position AS INTEGER) AS position,
       CASE WHEN n_values IS NULL THEN 'string' WHEN is_int THEN 'int' WHEN is_bigint THEN 'bigint'
            WHEN is_double THEN 'double' ELSE 'string' END AS inferred_type,
       coalesce(n_values, 0) AS n_values
FROM positions p LEFT JOIN per_position USING (path, position)
