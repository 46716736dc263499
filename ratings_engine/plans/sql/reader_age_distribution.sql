-- Readers aged 10 to 100 per five-year band.
SELECT CASE WHEN b = 0 THEN '0-5' ELSE CAST(b AS VARCHAR) || '-' || CAST(b + 4 AS VARCHAR) END AS age_band,
       b AS band_start, count(*) AS n_users
FROM (SELECT CASE WHEN age IS NULL OR isnan(age) OR age < 0 OR age > 100 THEN NULL WHEN age <= 5 THEN 0 ELSE CAST(5 * ceil(age / 5) - 4 AS INTEGER) END AS b FROM users WHERE NOT isnan(age) AND age BETWEEN 10 AND 100)
GROUP BY b
