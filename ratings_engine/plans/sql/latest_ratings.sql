-- Current rating per (reader, edition): latest rated_at, then ingested_at, then rating.
SELECT user_id, isbn, rating, rated_at, ingested_at, n_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, isbn) AS n_rows,
         row_number() OVER (PARTITION BY user_id, isbn
                            ORDER BY rated_at DESC NULLS LAST, ingested_at DESC,
                                     (rating IS NOT NULL AND NOT isnan(rating)) DESC,
                                     CASE WHEN NOT isnan(rating) THEN rating END DESC NULLS LAST) AS rn
  FROM ratings) WHERE rn = 1
