-- Rating rows of unknown editions and unknown readers.
SELECT 'unknown_book' AS reason, count(*) AS n_rows,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating > 0) AS n_explicit,
       count(DISTINCT isbn) AS n_distinct
FROM ratings WHERE isbn NOT IN (SELECT isbn FROM books)
UNION ALL
SELECT 'unknown_user', count(*),
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating > 0),
       count(DISTINCT user_id)
FROM ratings WHERE user_id NOT IN (SELECT user_id FROM users)
