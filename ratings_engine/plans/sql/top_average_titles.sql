-- The 20 titles with the highest mean rating.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books),
avgs AS (
  SELECT p.title, avg(CASE WHEN NOT isnan(r.rating) THEN r.rating END) AS avg_rating
  FROM ratings r JOIN pairs p ON r.isbn = p.isbn GROUP BY p.title)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, title ASC NULLS LAST) AS BIGINT) AS rank, title, avg_rating
  FROM avgs) WHERE rank <= 20
