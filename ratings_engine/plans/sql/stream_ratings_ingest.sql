-- One row per distinct rating row.
SELECT DISTINCT user_id, isbn, rating, rated_at, ingested_at FROM ratings
