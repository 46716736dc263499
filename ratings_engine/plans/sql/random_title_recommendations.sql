-- Neighbour rows of the seeded popular title (seed 7).
WITH pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
ter AS (
  SELECT r.user_id, r.isbn, p.title, r.rating FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0),
popular AS (SELECT title FROM ter GROUP BY title HAVING count(*) >= 250),
cells AS (SELECT t.title, t.user_id, avg(t.rating) AS value FROM ter t JOIN popular USING (title) GROUP BY t.title, t.user_id),
norms AS (SELECT title, sqrt(sum(value * value)) AS norm FROM cells GROUP BY title),
dots AS (
  SELECT a.title AS a, b.title AS b, sum(a.value * b.value) AS dot
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.title <> b.title
  GROUP BY a.title, b.title),
all_pairs AS (SELECT x.title AS a, y.title AS b FROM popular x, popular y WHERE x.title <> y.title),
dist AS (
  SELECT ap.a, ap.b,
         greatest(0.0, 1 - coalesce(d.dot / (na.norm * nb.norm), 0.0)) AS distance
  FROM all_pairs ap
  LEFT JOIN dots d ON d.a = ap.a AND d.b = ap.b
  JOIN norms na ON na.title = ap.a JOIN norms nb ON nb.title = ap.b),
ranked AS (
  SELECT a AS title, row_number() OVER (PARTITION BY a ORDER BY round(distance, 6), b) AS rank,
         b AS neighbour, distance
  FROM dist),
neighbours AS (SELECT title, rank, neighbour, distance FROM ranked WHERE rank <= 5),
chosen AS (SELECT title FROM popular ORDER BY md5('7:' || title), title LIMIT 1)
SELECT c.title AS seed_title, n.rank, n.neighbour, n.distance FROM neighbours n JOIN chosen c ON n.title = c.title
