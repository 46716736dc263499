-- Every distinct request answered with its seed title's five neighbours and their details.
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
details AS (
  SELECT title, isbn, author,
         CASE WHEN regexp_full_match(year_of_publication, '[0-9]{1,4}') THEN CAST(year_of_publication AS INTEGER) END AS pub_year,
         publisher, image_url_l AS image_url
  FROM (
    SELECT b.*, row_number() OVER (
             PARTITION BY b.title
             ORDER BY b.isbn, b.author NULLS LAST, b.year_of_publication NULLS LAST, b.publisher NULLS LAST, b.image_url_l NULLS LAST) AS rn
    FROM books b
    WHERE b.title IN (SELECT title FROM popular)
      AND b.isbn IN (SELECT isbn FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating > 0)) x
  WHERE rn = 1),
reqs AS (SELECT DISTINCT request_id, title FROM lookup_requests),
numbered AS (SELECT title, row_number() OVER (ORDER BY title) - 1 AS pos, count(*) OVER () AS p FROM popular),
seeded AS (
  SELECT r.request_id, r.title AS req_title,
         CASE WHEN r.title IN (SELECT title FROM popular) THEN r.title
              ELSE (SELECT n.title FROM numbered n WHERE n.pos = r.request_id % n.p) END AS seed_title,
         NOT coalesce(r.title IN (SELECT title FROM popular), false) AS is_fallback
  FROM reqs r),
answers AS (
  SELECT s.request_id, s.seed_title, s.is_fallback, CAST(n.rank AS BIGINT) AS rank, n.neighbour AS title,
         d.author, d.pub_year, d.publisher, d.image_url, n.distance
  FROM seeded s JOIN neighbours n ON n.title = s.seed_title
  LEFT JOIN details d ON d.title = n.neighbour)
SELECT * FROM answers
