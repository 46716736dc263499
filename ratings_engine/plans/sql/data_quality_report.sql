-- Shape, Spark type name and missing count (NULL, or NaN for doubles) of every column of three tables.
WITH b AS (SELECT count(*) AS n FROM books), u AS (SELECT count(*) AS n FROM users), r AS (SELECT count(*) AS n FROM ratings)
SELECT 'books' AS table_name, c AS column_name, (SELECT n FROM b) AS n_rows, CAST(8 AS INTEGER) AS n_columns, 'string' AS data_type, m AS n_missing
FROM (
  SELECT 'isbn' AS c, count(*) FILTER (WHERE isbn IS NULL) AS m FROM books UNION ALL
  SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM books UNION ALL
  SELECT 'author', count(*) FILTER (WHERE author IS NULL) FROM books UNION ALL
  SELECT 'year_of_publication', count(*) FILTER (WHERE year_of_publication IS NULL) FROM books UNION ALL
  SELECT 'publisher', count(*) FILTER (WHERE publisher IS NULL) FROM books UNION ALL
  SELECT 'image_url_s', count(*) FILTER (WHERE image_url_s IS NULL) FROM books UNION ALL
  SELECT 'image_url_m', count(*) FILTER (WHERE image_url_m IS NULL) FROM books UNION ALL
  SELECT 'image_url_l', count(*) FILTER (WHERE image_url_l IS NULL) FROM books)
UNION ALL
SELECT 'users', c, (SELECT n FROM u), CAST(3 AS INTEGER), t, m
FROM (
  SELECT 'user_id' AS c, 'bigint' AS t, count(*) FILTER (WHERE user_id IS NULL) AS m FROM users UNION ALL
  SELECT 'location', 'string', count(*) FILTER (WHERE location IS NULL) FROM users UNION ALL
  SELECT 'age', 'double', count(*) FILTER (WHERE age IS NULL OR isnan(age)) FROM users)
UNION ALL
SELECT 'ratings', c, (SELECT n FROM r), CAST(5 AS INTEGER), t, m
FROM (
  SELECT 'user_id' AS c, 'bigint' AS t, count(*) FILTER (WHERE user_id IS NULL) AS m FROM ratings UNION ALL
  SELECT 'isbn', 'string', count(*) FILTER (WHERE isbn IS NULL) FROM ratings UNION ALL
  SELECT 'rating', 'double', count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) FROM ratings UNION ALL
  SELECT 'rated_at', 'timestamp', count(*) FILTER (WHERE rated_at IS NULL) FROM ratings UNION ALL
  SELECT 'ingested_at', 'timestamp', count(*) FILTER (WHERE ingested_at IS NULL) FROM ratings)
