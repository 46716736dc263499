-- Summary of explicit rating counts per title, exact interpolated quartiles.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
ter AS (
  SELECT r.user_id, r.isbn, p.title, r.rating, r.ingested_at FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0),
n AS (SELECT title, count(*) AS n FROM ter GROUP BY title)
SELECT count(*) AS n_titles, avg(n) AS mean, stddev_samp(n) AS stddev, CAST(min(n) AS DOUBLE) AS min,
       quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3, CAST(max(n) AS DOUBLE) AS max FROM n
