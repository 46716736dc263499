"""Filters and joins that turn the three inputs into titled rating rows.

An item is a title, not an ISBN: a rating belongs once to each distinct title
its ISBN is listed under.  Joins compare ISBN strings exactly.

Join algorithms are left to Catalyst and adaptive execution: a side whose
runtime size is under the broadcast threshold is broadcast, otherwise both
sides are shuffled and the skew-join rule splits the partition of a hot ISBN
or reader.  Aggregating jobs pre-aggregate ratings per ISBN before the join
so the hot edition becomes one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.functions.columns import explicit, present


def explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows with a rating that is not NULL, not NaN and above 0 (repeats kept)."""
    return ratings.where(explicit(F.col("rating")))


def valid_ages(users: DataFrame, low: float = 10.0, high: float = 100.0) -> DataFrame:
    """Readers with ``low <= age <= high``; NULL and NaN ages are dropped."""
    return users.where(present(F.col("age")) & F.col("age").between(float(low), float(high)))


def title_pairs(books: DataFrame, keep_null_titles: bool = True) -> DataFrame:
    """Distinct (isbn, title) listings: repeated listings of one edition count once."""
    pairs = books.select("isbn", "title")
    if not keep_null_titles:
        pairs = pairs.where(F.col("title").isNotNull())
    return pairs.distinct()


def join_books(ratings: DataFrame, books: DataFrame, keep_null_titles: bool = True) -> DataFrame:
    """Every rating row of a listed edition, once per distinct title of its ISBN."""
    return ratings.join(title_pairs(books, keep_null_titles), "isbn", "inner")


def known_readers(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Rating rows whose reader is in ``users`` (user ids are unique there)."""
    return ratings.join(users.select("user_id"), "user_id", "left_semi")


def join_users_books(ratings: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Ratings of known readers of listed editions, with the reader's age and the title."""
    return ratings.join(users.select("user_id", "age"), "user_id", "inner").join(
        title_pairs(books), "isbn", "inner"
    )


def titled_explicit_ratings(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Explicit ratings of editions listed under a non-NULL title, one row per (rating, title)."""
    return join_books(explicit_ratings(ratings), books, keep_null_titles=False).select(
        "user_id", "isbn", "title", "rating"
    )


def filter_title(df: DataFrame, title: str) -> DataFrame:
    """Rows whose title equals ``title`` exactly (case, white space and accents matter)."""
    return df.where(F.col("title") == F.lit(title))


def isbn_rating_sums(ratings: DataFrame) -> DataFrame:
    """Per ISBN: number of present ratings and their sum, for joins that only need totals.

    Aggregating before the join to books turns the hot edition into one
    partial row per map task instead of a tenth of all rating rows.
    """
    ok = present(F.col("rating"))
    return ratings.groupBy("isbn").agg(
        F.count(F.when(ok, F.lit(1))).alias("n"),
        F.sum(F.when(ok, F.col("rating"))).alias("s"),
    )


def title_rating_totals(per_isbn: DataFrame, books: DataFrame, keep_null_titles: bool = True) -> DataFrame:
    """Per title: ``n`` present ratings and their sum ``s``, from per-ISBN totals."""
    return (
        per_isbn.join(title_pairs(books, keep_null_titles), "isbn", "inner")
        .groupBy("title")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
