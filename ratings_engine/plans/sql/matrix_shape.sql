-- Titles, readers and cells of the popular matrix.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
ter AS (
  SELECT r.user_id, r.isbn, p.title, r.rating FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0),
popular AS (SELECT title FROM ter GROUP BY title HAVING count(*) >= 250),
cells AS (SELECT DISTINCT t.title, t.user_id FROM ter t JOIN popular USING (title))
SELECT (SELECT count(*) FROM popular) AS n_titles,
       (SELECT count(DISTINCT user_id) FROM cells) AS n_users,
       (SELECT count(*) FROM cells) AS n_cells
