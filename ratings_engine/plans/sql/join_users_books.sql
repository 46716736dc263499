-- Ratings of known readers of listed editions, with age and title.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books)
SELECT r.user_id, r.isbn, p.title, r.rating, u.age
FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN pairs p ON r.isbn = p.isbn
