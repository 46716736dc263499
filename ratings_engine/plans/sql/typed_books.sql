-- Distinct listings, year parsed, ISBN checked.
SELECT isbn,
       CASE WHEN regexp_full_match(isbn, '[0-9]{9}[0-9X]') THEN (length(isbn) = 10 AND regexp_full_match(isbn, '[0-9]{9}[0-9X]') AND (
   10 * CAST(substr(isbn, 1, 1) AS INTEGER) + 9 * CAST(substr(isbn, 2, 1) AS INTEGER) + 8 * CAST(substr(isbn, 3, 1) AS INTEGER)
 + 7 * CAST(substr(isbn, 4, 1) AS INTEGER) + 6 * CAST(substr(isbn, 5, 1) AS INTEGER) + 5 * CAST(substr(isbn, 6, 1) AS INTEGER)
 + 4 * CAST(substr(isbn, 7, 1) AS INTEGER) + 3 * CAST(substr(isbn, 8, 1) AS INTEGER) + 2 * CAST(substr(isbn, 9, 1) AS INTEGER)
 + CASE WHEN substr(isbn, 10, 1) = 'X' THEN 10 ELSE CAST(substr(isbn, 10, 1) AS INTEGER) END) % 11 = 0) ELSE false END AS isbn_valid,
       title, author,
       CASE WHEN regexp_full_match(year_of_publication, '[0-9]{1,4}') THEN CAST(year_of_publication AS INTEGER) END AS pub_year,
       publisher, image_url_s, image_url_m, image_url_l
FROM (SELECT DISTINCT * FROM books)
