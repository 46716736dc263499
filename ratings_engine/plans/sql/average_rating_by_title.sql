-- Mean of present ratings per title over listed editions, zeros included; readers not joined.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books)
SELECT p.title, avg(CASE WHEN NOT isnan(r.rating) THEN r.rating END) AS avg_rating
FROM ratings r JOIN pairs p ON r.isbn = p.isbn
GROUP BY p.title
