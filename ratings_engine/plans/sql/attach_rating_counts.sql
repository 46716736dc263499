-- Titled explicit ratings with their title's row count.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
ter AS (
  SELECT r.user_id, r.isbn, p.title, r.rating FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0)
SELECT user_id, isbn, title, rating, count(*) OVER (PARTITION BY title) AS n_ratings FROM ter
