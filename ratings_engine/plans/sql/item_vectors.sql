-- Non-zero popular-matrix cells with their title's norm.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
ter AS (
  SELECT r.user_id, r.isbn, p.title, r.rating FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0),
popular AS (SELECT title FROM ter GROUP BY title HAVING count(*) >= 250),
cells AS (SELECT t.title, t.user_id, avg(t.rating) AS value FROM ter t JOIN popular USING (title) GROUP BY t.title, t.user_id)
SELECT title, user_id, value, sqrt(sum(value * value) OVER (PARTITION BY title)) AS norm
FROM cells WHERE value <> 0
