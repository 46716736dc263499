-- Every rating row joined to the distinct (isbn, title) listings, NULL titles kept.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books)
SELECT r.user_id, r.isbn, p.title, r.rating, r.rated_at
FROM ratings r JOIN pairs p ON r.isbn = p.isbn
