-- Explicit ratings: not NULL, not NaN, above zero; repeats kept.
SELECT user_id, isbn, rating, rated_at, ingested_at
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating > 0
