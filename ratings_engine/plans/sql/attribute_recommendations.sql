-- Brute force over every pair of catalogue titles: cosine over title-by-ISBN mean-year vectors,
-- five nearest per requested title, expanded to every distinct listing of each neighbour.
WITH cells AS (
  SELECT title, isbn,
         coalesce(avg(CASE WHEN regexp_full_match(year_of_publication, '[0-9]{1,4}') THEN CAST(year_of_publication AS INTEGER) END), 0.0) AS value
  FROM books WHERE title IS NOT NULL GROUP BY title, isbn),
titles AS (SELECT DISTINCT title FROM cells),
asked AS (SELECT DISTINCT title FROM lookup_requests WHERE title IN (SELECT title FROM titles)),
norms AS (SELECT title, sqrt(sum(value * value)) AS norm FROM cells GROUP BY title),
dots AS (
  SELECT a.title AS a, b.title AS b, sum(a.value * b.value) AS dot
  FROM cells a JOIN cells b ON a.isbn = b.isbn AND a.title <> b.title
  WHERE a.title IN (SELECT title FROM asked) GROUP BY 1, 2),
dist AS (
  SELECT q.title AS a, t.title AS b,
         CASE WHEN d.dot IS NULL OR na.norm = 0 OR nb.norm = 0 THEN 1.0
              ELSE greatest(0.0, 1 - d.dot / (na.norm * nb.norm)) END AS distance
  FROM asked q JOIN titles t ON t.title <> q.title
  LEFT JOIN dots d ON d.a = q.title AND d.b = t.title
  JOIN norms na ON na.title = q.title JOIN norms nb ON nb.title = t.title),
nb AS (
  SELECT * FROM (
    SELECT a AS title, CAST(row_number() OVER (PARTITION BY a ORDER BY round(distance, 6), b) AS BIGINT) AS rank, b AS neighbour, distance
    FROM dist) WHERE rank <= 5),
reqs AS (SELECT DISTINCT request_id, title FROM lookup_requests),
listings AS (SELECT DISTINCT * FROM books WHERE title IS NOT NULL)
SELECT r.request_id, n.rank, n.distance, l.isbn, l.title, l.author, l.year_of_publication, l.publisher, l.image_url_l
FROM reqs r JOIN nb n ON n.title = r.title JOIN listings l ON l.title = n.neighbour
