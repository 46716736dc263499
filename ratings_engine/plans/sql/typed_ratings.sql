-- Distinct rows whose rating is one of the integers 0 to 10, rating as INT.
SELECT DISTINCT user_id, isbn, CAST(rating AS INTEGER) AS rating, rated_at, ingested_at
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0 AND 10 AND rating = floor(rating)
