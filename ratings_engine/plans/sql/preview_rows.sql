-- First five catalogue rows in ISBN order.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY isbn, title NULLS LAST, author NULLS LAST, year_of_publication NULLS LAST,
                                 publisher NULLS LAST, image_url_s NULLS LAST, image_url_m NULLS LAST, image_url_l NULLS LAST) AS BIGINT) AS row_number,
         isbn, title, author, year_of_publication, publisher, image_url_s, image_url_m, image_url_l
  FROM books) WHERE row_number <= 5
