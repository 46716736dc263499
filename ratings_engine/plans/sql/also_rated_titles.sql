-- Sets of titles grown one title at a time; a set is kept while 50 readers have rated all of it.
WITH RECURSIVE pairs AS (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL),
rated AS (
  SELECT DISTINCT r.user_id, p.title FROM ratings r JOIN pairs p ON r.isbn = p.isbn
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating > 0),
readers AS (SELECT title, list(DISTINCT user_id) AS who FROM rated GROUP BY title HAVING count(*) >= 50),
sets(titles, who) AS (
  SELECT [title], who FROM readers
  UNION ALL
  SELECT list_append(s.titles, r.title), list_intersect(s.who, r.who)
  FROM sets s JOIN readers r ON r.title > s.titles[-1]
  WHERE len(list_intersect(s.who, r.who)) >= 50),
counts AS (SELECT titles, len(who) AS n FROM sets),
split AS (SELECT titles, n, unnest(titles) AS also_rated FROM counts WHERE len(titles) > 1),
rules AS (SELECT list_filter(titles, lambda t: t <> also_rated) AS given, also_rated, n FROM split)
SELECT r.given, r.also_rated, r.n AS n_readers, r.n / g.n AS share,
       r.n / g.n * (SELECT count(DISTINCT user_id) FROM rated) / t.n AS lift
FROM rules r JOIN counts g ON g.titles = r.given JOIN counts t ON t.titles = [r.also_rated]
