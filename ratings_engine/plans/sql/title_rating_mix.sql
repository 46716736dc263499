-- Per title: rating rows, implicit zeros, explicit ratings, mean of present ratings and mean of explicit ones.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books),
rows AS (SELECT p.title, r.rating FROM ratings r JOIN pairs p ON r.isbn = p.isbn)
SELECT title,
       count(*) AS n_rows,
       count(*) FILTER (WHERE rating = 0 AND NOT isnan(rating)) AS n_implicit,
       count(*) FILTER (WHERE rating > 0 AND NOT isnan(rating)) AS n_explicit,
       avg(rating) FILTER (WHERE NOT isnan(rating)) AS avg_all,
       avg(rating) FILTER (WHERE rating > 0 AND NOT isnan(rating)) AS avg_explicit,
       CASE WHEN count(*) FILTER (WHERE NOT isnan(rating)) > 0
            THEN (count(*) FILTER (WHERE rating = 0 AND NOT isnan(rating))) / (count(*) FILTER (WHERE NOT isnan(rating))) END AS implicit_share
FROM rows GROUP BY title
