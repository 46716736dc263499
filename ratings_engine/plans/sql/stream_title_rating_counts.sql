-- Explicit rating count and mean per title over the whole stream.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
ter AS (
  SELECT r.user_id, r.isbn, p.title, r.rating, r.ingested_at FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0)
SELECT title, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ter GROUP BY title
