-- Every ISBN string of books or ratings, validated, canonicalised and counted.
WITH ids AS (SELECT isbn FROM books UNION SELECT isbn FROM ratings),
cleaned AS (SELECT isbn, replace(replace(replace(isbn, ' ', ''), '-', ''), 'x', 'X') AS c FROM ids),
checked AS (
  SELECT isbn, c,
         CASE WHEN regexp_full_match(isbn, '[0-9]{9}[0-9X]') THEN (length(isbn) = 10 AND regexp_full_match(isbn, '[0-9]{9}[0-9X]') AND (
   10 * CAST(substr(isbn, 1, 1) AS INTEGER) + 9 * CAST(substr(isbn, 2, 1) AS INTEGER) + 8 * CAST(substr(isbn, 3, 1) AS INTEGER)
 + 7 * CAST(substr(isbn, 4, 1) AS INTEGER) + 6 * CAST(substr(isbn, 5, 1) AS INTEGER) + 5 * CAST(substr(isbn, 6, 1) AS INTEGER)
 + 4 * CAST(substr(isbn, 7, 1) AS INTEGER) + 3 * CAST(substr(isbn, 8, 1) AS INTEGER) + 2 * CAST(substr(isbn, 9, 1) AS INTEGER)
 + CASE WHEN substr(isbn, 10, 1) = 'X' THEN 10 ELSE CAST(substr(isbn, 10, 1) AS INTEGER) END) % 11 = 0) ELSE false END AS is_valid,
         CASE WHEN regexp_full_match(c, '[0-9]{9}[0-9X]') THEN (length(c) = 10 AND regexp_full_match(c, '[0-9]{9}[0-9X]') AND (
   10 * CAST(substr(c, 1, 1) AS INTEGER) + 9 * CAST(substr(c, 2, 1) AS INTEGER) + 8 * CAST(substr(c, 3, 1) AS INTEGER)
 + 7 * CAST(substr(c, 4, 1) AS INTEGER) + 6 * CAST(substr(c, 5, 1) AS INTEGER) + 5 * CAST(substr(c, 6, 1) AS INTEGER)
 + 4 * CAST(substr(c, 7, 1) AS INTEGER) + 3 * CAST(substr(c, 8, 1) AS INTEGER) + 2 * CAST(substr(c, 9, 1) AS INTEGER)
 + CASE WHEN substr(c, 10, 1) = 'X' THEN 10 ELSE CAST(substr(c, 10, 1) AS INTEGER) END) % 11 = 0) ELSE false END AS c_valid
  FROM cleaned)
SELECT k.isbn, k.is_valid, CASE WHEN k.c_valid THEN k.c END AS canonical,
       k.isbn IN (SELECT isbn FROM books) AS in_books,
       (SELECT count(*) FROM ratings r WHERE r.isbn = k.isbn) AS n_rating_rows
FROM checked k
