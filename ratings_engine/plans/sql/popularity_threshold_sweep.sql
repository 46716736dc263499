-- Popular-matrix size for each threshold.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
ter AS (
  SELECT r.user_id, r.isbn, p.title, r.rating, r.ingested_at FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0),
n AS (SELECT title, count(*) AS n FROM ter GROUP BY title),
th(m) AS (VALUES (10), (25), (50), (100), (250), (500), (1000))
SELECT CAST(th.m AS BIGINT) AS min_ratings,
  (SELECT count(*) FROM n WHERE n.n >= th.m) AS n_titles,
  (SELECT coalesce(sum(n.n), 0) FROM n WHERE n.n >= th.m) AS n_ratings,
  (SELECT count(DISTINCT t.user_id) FROM ter t JOIN n ON n.title = t.title WHERE n.n >= th.m) AS n_users,
  (SELECT count(*) FROM (SELECT DISTINCT t.title, t.user_id FROM ter t JOIN n ON n.title = t.title WHERE n.n >= th.m)) AS n_cells
FROM th
