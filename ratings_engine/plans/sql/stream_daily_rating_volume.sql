-- Per UTC day of rated_at: on-time rows (arrived by the next midnight + 48 h), explicit on-time rows and late rows.
SELECT day,
       count(*) FILTER (WHERE on_time) AS n_ratings,
       count(*) FILTER (WHERE on_time AND rating IS NOT NULL AND NOT isnan(rating) AND rating > 0) AS n_explicit,
       count(*) FILTER (WHERE NOT on_time) AS n_late
FROM (
  SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, rating,
         ingested_at <= (CAST(CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY) AT TIME ZONE 'UTC' AS on_time
  FROM ratings WHERE rated_at IS NOT NULL)
GROUP BY day
