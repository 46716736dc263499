-- Per UTC day of request: requests, hits, fallbacks and blank titles.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
ter AS (
  SELECT r.user_id, r.isbn, p.title, r.rating, r.ingested_at FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0),
popular AS (SELECT title, count(*) AS n FROM ter GROUP BY title HAVING count(*) >= 250),
reqs AS (SELECT DISTINCT request_id, title, requested_at FROM lookup_requests)
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_requests,
  count(*) FILTER (WHERE title IN (SELECT title FROM popular)) AS n_hits,
  count(*) FILTER (WHERE NOT coalesce(title IN (SELECT title FROM popular), false)) AS n_fallbacks,
  count(*) FILTER (WHERE title IS NULL OR regexp_full_match(title, '\s*')) AS n_blank
FROM reqs GROUP BY 1
