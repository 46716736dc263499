-- Titles listed under two or more ISBNs.
SELECT title, count(DISTINCT isbn) AS n_isbns, count(DISTINCT author) AS n_authors,
       min(y) AS min_year, max(y) AS max_year
FROM (
  SELECT title, isbn, author,
         CASE WHEN regexp_full_match(year_of_publication, '[0-9]{1,4}') AND CAST(year_of_publication AS INTEGER) > 0
              THEN CAST(year_of_publication AS INTEGER) END AS y
  FROM books WHERE title IS NOT NULL)
GROUP BY title HAVING count(DISTINCT isbn) >= 2
