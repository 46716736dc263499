-- Present ratings per reader cohort and title.
WITH pairs AS (SELECT DISTINCT isbn, title FROM books),
counts AS (
  SELECT CASE WHEN isnan(u.age) THEN '51+' ELSE CASE WHEN age BETWEEN 10 AND 20 THEN '10-20' WHEN age BETWEEN 21 AND 30 THEN '21-30'
            WHEN age BETWEEN 31 AND 40 THEN '31-40' WHEN age BETWEEN 41 AND 50 THEN '41-50' ELSE '51+' END END AS cohort, p.title,
         count(CASE WHEN NOT isnan(r.rating) THEN 1 END) AS n_ratings
  FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN pairs p ON r.isbn = p.isbn
  GROUP BY 1, 2)
SELECT cohort, title, n_ratings FROM counts
