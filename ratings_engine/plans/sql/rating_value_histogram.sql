-- Rows per distinct rating value and their share of all rows.
SELECT rating, count(*) AS n_rows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
