-- Count and mean of present ratings of one exact title over known readers.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books)
SELECT count(CASE WHEN NOT isnan(r.rating) THEN 1 END) AS n_ratings,
       avg(CASE WHEN NOT isnan(r.rating) THEN r.rating END) AS avg_rating
FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN pairs p ON r.isbn = p.isbn
WHERE p.title = 'Feral Lanterns'
