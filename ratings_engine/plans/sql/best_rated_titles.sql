-- Top 10 by mean, then count.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books),
stats AS (
  SELECT p.title,
         avg(CASE WHEN NOT isnan(r.rating) THEN r.rating END) AS avg_rating,
         count(CASE WHEN NOT isnan(r.rating) THEN 1 END) AS n_ratings
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN pairs p ON r.isbn = p.isbn
  GROUP BY p.title)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, n_ratings DESC, title ASC NULLS LAST) AS BIGINT) AS rank, title, avg_rating, n_ratings FROM stats) WHERE rank <= 10
