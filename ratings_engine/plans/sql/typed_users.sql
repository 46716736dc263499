-- Readers with NaN ages read as NULL.
SELECT user_id, location, CASE WHEN isnan(age) THEN NULL ELSE age END AS age FROM users
