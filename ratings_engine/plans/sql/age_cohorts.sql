-- Reading cohort of every reader; NULL, NaN, gaps and the rest are '51+'.
SELECT user_id, age,
       CASE WHEN isnan(age) THEN '51+' ELSE CASE WHEN age BETWEEN 10 AND 20 THEN '10-20' WHEN age BETWEEN 21 AND 30 THEN '21-30'
            WHEN age BETWEEN 31 AND 40 THEN '31-40' WHEN age BETWEEN 41 AND 50 THEN '41-50' ELSE '51+' END END AS cohort
FROM users
