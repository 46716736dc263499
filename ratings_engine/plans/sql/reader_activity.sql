-- Per reader: rows, explicit rows and mean, distinct editions, active period, known or not.
SELECT r.user_id, count(*) AS n_rows,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating > 0) AS n_explicit,
       avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating > 0) AS avg_explicit,
       count(DISTINCT isbn) AS n_isbns, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       r.user_id IN (SELECT user_id FROM users) AS known_user
FROM ratings r GROUP BY r.user_id
