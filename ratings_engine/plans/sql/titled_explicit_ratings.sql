-- Explicit ratings joined to distinct non-NULL (isbn, title) listings on the exact ISBN.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL)
SELECT r.user_id, r.isbn, p.title, r.rating
FROM ratings r JOIN pairs p ON r.isbn = p.isbn
WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0
