-- Arrival time of the 250th explicit row of each title.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
ter AS (
  SELECT r.user_id, r.isbn, p.title, r.rating, r.ingested_at FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0)
SELECT title, ingested_at AS crossed_at FROM (SELECT title, ingested_at, row_number() OVER (PARTITION BY title ORDER BY ingested_at) AS rn FROM ter) WHERE rn = 250
