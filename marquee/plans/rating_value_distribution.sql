-- Rows per score value, null its own row.
SELECT rating, count(*) AS n_rows FROM ratings GROUP BY rating
