-- Ratings of every title in every month, compared with the calendar month before.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
counts AS (
  SELECT p.title, CAST(date_trunc('month', r.rated_at) AS DATE) AS month, count(*) AS n
  FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rated_at IS NOT NULL
  GROUP BY ALL),
rises AS (
  SELECT c.month, c.title, c.n AS n_ratings, c.n - coalesce(b.n, 0) AS rise
  FROM counts c LEFT JOIN counts b ON b.title = c.title AND b.month = c.month - INTERVAL 1 MONTH
  WHERE c.month > (SELECT min(month) FROM counts)),
ranked AS (SELECT month, row_number() OVER (PARTITION BY month ORDER BY rise DESC, n_ratings DESC, title) AS rank, title, n_ratings, rise FROM rises WHERE rise > 0)
SELECT * FROM ranked WHERE rank <= 10
