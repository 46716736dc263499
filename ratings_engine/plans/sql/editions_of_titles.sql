-- Distinct listings whose title is exactly a requested one.
SELECT isbn, title, author, year_of_publication, publisher, image_url_l
FROM (SELECT DISTINCT * FROM books)
WHERE title IN (SELECT title FROM lookup_requests WHERE title IS NOT NULL)
