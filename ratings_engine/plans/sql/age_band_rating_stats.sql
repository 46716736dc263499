-- Explicit rating volume, raters and mean per band of readers aged 10 to 100.
SELECT CASE WHEN b = 0 THEN '0-5' ELSE CAST(b AS VARCHAR) || '-' || CAST(b + 4 AS VARCHAR) END AS age_band,
       b AS band_start, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM (
  SELECT r.user_id, r.rating, CASE WHEN age IS NULL OR isnan(age) OR age < 0 OR age > 100 THEN NULL WHEN age <= 5 THEN 0 ELSE CAST(5 * ceil(age / 5) - 4 AS INTEGER) END AS b
  FROM ratings r JOIN users u ON r.user_id = u.user_id
  WHERE NOT isnan(u.age) AND u.age BETWEEN 10 AND 100
    AND r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0)
GROUP BY b
