-- Five-year band of every reader.
SELECT user_id, age,
       CASE WHEN b IS NULL THEN 'Unknown' WHEN b = 0 THEN '0-5' ELSE CAST(b AS VARCHAR) || '-' || CAST(b + 4 AS VARCHAR) END AS age_band,
       b AS band_start
FROM (SELECT user_id, age, CASE WHEN age IS NULL OR isnan(age) OR age < 0 OR age > 100 THEN NULL WHEN age <= 5 THEN 0 ELSE CAST(5 * ceil(age / 5) - 4 AS INTEGER) END AS b FROM users)
