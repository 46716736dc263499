"""Recommendations per reader, their uptake, and books merged over spellings.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from ratings_engine.functions.columns import canonical_isbn
from ratings_engine.operators import leaderboards, merges, readers
from ratings_engine.plans import jobs
from ratings_engine.sources import tables


def at(hour: int) -> dt.datetime:
    return dt.datetime(2005, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def test_nobody_is_recommended_a_title_they_know(spark, odd):
    found = jobs.reader_recommendations(spark, odd, min_ratings=20)
    ratings, books = tables.ratings(spark, odd), tables.books(spark, odd)
    known = ratings.join(books, "isbn").select("user_id", "title")
    assert found.count() > 0
    assert found.join(known, ["user_id", "title"], "left_semi").count() == 0


def test_a_rating_at_the_time_of_the_request_makes_a_title_known(spark):
    requests = spark.createDataFrame(
        [(1, "q", 7, at(5)), (1, "q", 7, at(5)), (2, "q", 7, at(2)), (3, "q", 8, at(5)), (4, "q", None, at(5))], tables.REQUESTS_SCHEMA
    )
    answers = spark.createDataFrame([(i, False, 1, "A") for i in (1, 2, 3, 4)], "request_id long, is_fallback boolean, rank long, title string")
    books = spark.createDataFrame([(i, "A", *[None] * 6) for i in ("1", "2", "2")], tables.BOOKS_SCHEMA)
    ratings = spark.createDataFrame([(7, "1", 0.0, at(5), at(5)), (7, "2", 3.0, at(9), at(9)), (8, "1", 3.0, None, at(1))], tables.RATINGS_SCHEMA)
    found = readers.recommendation_uptake(requests, answers, ratings, books).collect()
    # Request 1 comes at the very time of the first rating, request 2 before it; reader 8 has no dated rating.
    assert [tuple(r) for r in found] == [(False, 1, 3, 1, 1)]


def key(title: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", title).lower().split())


def merged(ratings: list, books: list, canonical: dict[str, str | None]) -> list[tuple]:
    """The merge, row by row."""
    titles: dict[str, set[str]] = {}
    for isbn, title, *_ in books:
        if title is not None:
            titles.setdefault(canonical[isbn] or isbn, set()).add(key(title))
    groups: dict[tuple, list] = {}
    for row in {(r[0], r[1], repr(r[2]), r[3], r[4]): r for r in ratings}.values():
        if row[2] in range(1, 11):
            for title in titles.get(canonical[row[1]] or row[1], ()):
                groups.setdefault((title, row[0]), []).append(((row[3] is not None, row[3] or row[4]), row[4], row[2], row[3]))
    return sorted((t, u, int(max(rows, key=lambda r: r[:3])[2]), str(max(rows, key=lambda r: r[:3])[3]), len(rows)) for (t, u), rows in groups.items())


def result(df) -> list[tuple]:
    return sorted((r.norm_title, r.user_id, r.rating, str(r.rated_at), r.n_rows) for r in df.collect())


def test_merged_ratings_equal_a_row_by_row_merge(spark, odd):
    ratings, books = tables.ratings(spark, odd), tables.books(spark, odd)
    isbns = ratings.select("isbn").union(books.select("isbn")).distinct()
    canonical = {r.isbn: r.c for r in isbns.select("isbn", canonical_isbn(isbns.isbn).alias("c")).collect()}
    found = result(jobs.merged_book_ratings(spark, odd))
    assert found == merged(ratings.collect(), books.collect(), canonical) and found


def test_spellings_and_redelivery_do_not_change_merged_ratings(spark):
    draw = random.Random(3)
    books = [("080442957X", "The  Long road", *[None] * 6), ("0306406152", "Other", *[None] * 6)]
    rows = [(u, draw.choice(["080442957X", "0306406152"]), float(draw.randint(0, 11)), at(draw.randint(0, 3)), at(draw.randint(3, 5))) for u in range(6) for _ in range(5)]

    def found(ratings, listings):
        return result(merges.merged_book_ratings(spark.createDataFrame(ratings, tables.RATINGS_SCHEMA), spark.createDataFrame(listings, tables.BOOKS_SCHEMA)))

    plain = found(rows, books)
    respelled = [(u, "0-8044 2957x" if i == "080442957X" else i, *rest) for u, i, *rest in rows]
    assert found(respelled, [(i, f" {t.upper()} ", *rest) for i, t, *rest in books]) == plain
    assert found(rows + rows, books) == plain
    explicit = [r for r in rows if 1 <= r[2] <= 10]
    assert found(explicit, books) == plain


def test_a_month_without_ratings_counts_as_zero(spark):
    def month(m: int, n: int, title: str) -> list[tuple]:
        return [(title, dt.date(2005, m, 1), n)]

    rows = month(1, 9, "A") + month(2, 4, "A") + month(4, 5, "A") + month(1, 1, "B") + month(2, 3, "B") + month(4, 5, "B") + month(5, 6, "B")
    found = leaderboards.rising_titles(spark.createDataFrame(rows, "title string, month date, n_ratings long"), 1).orderBy("month").collect()
    assert [(r.month.month, r.rank, r.title, r.n_ratings, r.rise) for r in found] == [(2, 1, "B", 3, 2), (4, 1, "A", 5, 5), (5, 1, "B", 6, 1)]
