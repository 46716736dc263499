"""Per-title rating statistics and the title leaderboards.

Statistics are computed from per-ISBN partial totals joined to the distinct
listings, so the shuffle carries one row per edition rather than one per
rating.  Leaderboards sort with a total order (title breaks every tie, a NULL
title last) and cut with ``limit``, which Spark plans as a distributed top-k
(``TakeOrderedAndProject``); the rank is numbered on those few rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.functions.columns import present
from ratings_engine.operators.prepare import (
    filter_title,
    isbn_rating_sums,
    join_books,
    known_readers,
    title_pairs,
    title_rating_totals,
)


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > F.lit(0), total / count)


def average_rating_by_title(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Mean of present ratings (zeros and out-of-range values included) per title; readers not joined."""
    totals = title_rating_totals(isbn_rating_sums(ratings), books)
    return totals.select("title", _mean(F.col("s"), F.col("n")).alias("avg_rating"))


def title_stats(ratings: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Mean and count of present ratings per title, over known readers of listed editions."""
    totals = title_rating_totals(isbn_rating_sums(known_readers(ratings, users)), books)
    return totals.select(
        "title",
        _mean(F.col("s"), F.col("n")).alias("avg_rating"),
        F.col("n").cast("bigint").alias("n_ratings"),
    )


def ranked(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    """First ``n`` rows under a total order, numbered 1..n in a ``rank`` column."""
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.select("rank", *columns)


def top_average_titles(averages: DataFrame, n: int = 20) -> DataFrame:
    """Titles by mean rating, highest first; no minimum count."""
    order = [F.col("avg_rating").desc_nulls_last(), F.col("title").asc_nulls_last()]
    return ranked(averages, order, n, ["title", "avg_rating"])


def best_rated_titles(stats: DataFrame, n: int = 10) -> DataFrame:
    """Titles by mean rating, then rating count, both descending."""
    order = [
        F.col("avg_rating").desc_nulls_last(),
        F.col("n_ratings").desc(),
        F.col("title").asc_nulls_last(),
    ]
    return ranked(stats, order, n, ["title", "avg_rating", "n_ratings"])


def most_rated_titles(stats: DataFrame, n: int = 10) -> DataFrame:
    """Titles by rating count, then mean rating, both descending."""
    order = [
        F.col("n_ratings").desc(),
        F.col("avg_rating").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]
    return ranked(stats, order, n, ["title", "n_ratings", "avg_rating"])


def single_title_stats(ratings: DataFrame, users: DataFrame, books: DataFrame, title: str) -> DataFrame:
    """Exactly one row of (n_ratings, avg_rating) for one exact title; (0, NULL) when unrated.

    The title filter is applied to the listings before the join, so only the
    editions of that title are joined to the ratings.
    """
    listings = filter_title(books.select("isbn", "title"), title)
    rows = join_books(known_readers(ratings, users), listings)
    ok = F.col("rating").isNotNull() & ~F.isnan("rating")
    return rows.agg(
        F.count(F.when(ok, F.lit(1))).alias("n_ratings"),
        F.avg(F.when(ok, F.col("rating"))).alias("avg_rating"),
    )


def title_rating_mix(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Per title: how many ratings are implicit zeros, and the mean with and without them.

    A mean over all ratings counts every implicit zero as a very low score;
    putting both means side by side shows how much that lowers a title.
    Ratings are reduced per edition before the join to the catalogue.
    """
    rating = F.col("rating")
    ok = rating.isNotNull() & ~F.isnan(rating)
    is_explicit = ok & (rating > F.lit(0.0))
    per_isbn = ratings.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ok, F.lit(1))).alias("present"),
        F.count(F.when(ok & (rating == F.lit(0.0)), F.lit(1))).alias("zeros"),
        F.count(F.when(is_explicit, F.lit(1))).alias("explicit"),
        F.sum(F.when(ok, rating)).alias("s_all"),
        F.sum(F.when(is_explicit, rating)).alias("s_explicit"),
    )
    totals = (
        per_isbn.join(title_pairs(books), "isbn", "inner")
        .groupBy("title")
        .agg(*[F.sum(c).alias(c) for c in ("rows", "present", "zeros", "explicit", "s_all", "s_explicit")])
    )
    return totals.select(
        "title",
        F.col("rows").cast("bigint").alias("n_rows"),
        F.col("zeros").cast("bigint").alias("n_implicit"),
        F.col("explicit").cast("bigint").alias("n_explicit"),
        _mean(F.col("s_all"), F.col("present")).alias("avg_all"),
        _mean(F.col("s_explicit"), F.col("explicit")).alias("avg_explicit"),
        F.when(F.col("present") > F.lit(0), F.col("zeros") / F.col("present")).alias("implicit_share"),
    )


def monthly_title_counts(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """``(title, month, n_ratings)``: present ratings of each title by UTC calendar month of ``rated_at``."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
    dated = ratings.where(present(F.col("rating")) & F.col("rated_at").isNotNull())
    per_isbn = dated.groupBy("isbn", F.trunc(day, "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    return per_isbn.join(title_pairs(books, keep_null_titles=False), "isbn").groupBy("title", "month").agg(F.sum("n").alias("n_ratings"))


def rising_titles(monthly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles of each month that gained most ratings over the month before.

    A title without ratings in the month before starts from 0.  The first month of all
    has nothing to compare with and is left out.
    """
    before = Window.partitionBy("title").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    change = F.col("n_ratings") - F.when(follows, F.lag("n_ratings").over(before)).otherwise(0)
    first = monthly.agg(F.min("month")).first()[0]
    later = monthly.withColumn("rise", change).where(F.col("month") > F.lit(first))
    order = Window.partitionBy("month").orderBy(F.col("rise").desc(), F.col("n_ratings").desc(), "title")
    ranked = later.where("rise > 0").withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= F.lit(n))
    return ranked.select("month", "rank", "title", "n_ratings", "rise")
