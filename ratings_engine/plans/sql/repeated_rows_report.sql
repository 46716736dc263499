-- Repeated rows and keys (first column) of each input table.
SELECT 'books' AS table_name, (SELECT count(*) FROM books) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM books)) AS n_distinct_rows,
       (SELECT count(*) FROM books) - (SELECT count(*) FROM (SELECT DISTINCT * FROM books)) AS n_repeat_rows,
       (SELECT count(DISTINCT isbn) FROM books) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT isbn FROM (SELECT DISTINCT * FROM books) GROUP BY isbn HAVING count(*) >= 2)) AS n_conflicting_keys
UNION ALL
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS n_distinct_rows,
       (SELECT count(*) FROM users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS n_repeat_rows,
       (SELECT count(DISTINCT user_id) FROM users) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT user_id FROM (SELECT DISTINCT * FROM users) GROUP BY user_id HAVING count(*) >= 2)) AS n_conflicting_keys
UNION ALL
SELECT 'ratings' AS table_name, (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n_distinct_rows,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n_repeat_rows,
       (SELECT count(DISTINCT user_id) FROM ratings) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT user_id FROM (SELECT DISTINCT * FROM ratings) GROUP BY user_id HAVING count(*) >= 2)) AS n_conflicting_keys
UNION ALL
SELECT 'lookup_requests' AS table_name, (SELECT count(*) FROM lookup_requests) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lookup_requests)) AS n_distinct_rows,
       (SELECT count(*) FROM lookup_requests) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lookup_requests)) AS n_repeat_rows,
       (SELECT count(DISTINCT request_id) FROM lookup_requests) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT request_id FROM (SELECT DISTINCT * FROM lookup_requests) GROUP BY request_id HAVING count(*) >= 2)) AS n_conflicting_keys
UNION ALL
SELECT 'catalogue_feed' AS table_name, (SELECT count(*) FROM catalogue_feed) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM catalogue_feed)) AS n_distinct_rows,
       (SELECT count(*) FROM catalogue_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM catalogue_feed)) AS n_repeat_rows,
       (SELECT count(DISTINCT file_name) FROM catalogue_feed) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT file_name FROM (SELECT DISTINCT * FROM catalogue_feed) GROUP BY file_name HAVING count(*) >= 2)) AS n_conflicting_keys
