-- Readers aged 10 to 100 inclusive; NULL and NaN ages drop out.
SELECT user_id, location, age
FROM users
WHERE age IS NOT NULL AND NOT isnan(age) AND age BETWEEN 10 AND 100
