-- Requested titles that are not popular, with catalogue presence and explicit count.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
ter AS (
  SELECT r.user_id, r.isbn, p.title, r.rating, r.ingested_at FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0),
popular AS (SELECT title, count(*) AS n FROM ter GROUP BY title HAVING count(*) >= 250),
n AS (SELECT title, count(*) AS n FROM ter GROUP BY title),
reqs AS (SELECT DISTINCT request_id, title FROM lookup_requests)
SELECT r.title, count(*) AS n_requests, r.title IN (SELECT title FROM books WHERE title IS NOT NULL) AS in_catalogue,
       coalesce(any_value(n.n), 0) AS n_explicit
FROM reqs r LEFT JOIN n ON n.title = r.title
WHERE r.title IS NOT NULL AND r.title <> '' AND r.title NOT IN (SELECT title FROM popular)
GROUP BY r.title
