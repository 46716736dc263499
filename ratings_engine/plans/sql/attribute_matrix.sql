-- Mean parsed year per (title, isbn); 0 when none parses.
SELECT title, isbn,
       coalesce(avg(CASE WHEN regexp_full_match(year_of_publication, '[0-9]{1,4}') THEN CAST(year_of_publication AS INTEGER) END), 0.0) AS value
FROM books WHERE title IS NOT NULL GROUP BY title, isbn
