-- Movies rows whose title is missing, mis-decoded, padded, overlong or lacks a release year.
WITH checked AS (
  SELECT movie_id, title,
         CASE WHEN title IS NULL THEN ['null'] ELSE list_filter([
           CASE WHEN contains(title, chr(65533)) THEN 'replacement_char' END,
           CASE WHEN regexp_matches(title, '^\s|\s$') THEN 'padded' END,
           CASE WHEN length(title) > 200 THEN 'long' END,
           CASE WHEN NOT regexp_matches(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\(\d{4}\)$') THEN 'no_year' END
         ], lambda x: x IS NOT NULL) END AS issues
  FROM movies)
SELECT movie_id, title, issues FROM checked WHERE len(issues) > 0
