"""Reader age bands and reading cohorts, and what each cohort rates most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.functions.columns import age_band, band_start, cohort, present
from ratings_engine.operators.prepare import explicit_ratings, title_pairs, valid_ages


def age_bands(users: DataFrame) -> DataFrame:
    """Every reader with a five-year band label ('0-5' .. '96-100', else 'Unknown')."""
    return users.select("user_id", "age", age_band(F.col("age")).alias("age_band"), band_start(F.col("age")).alias("band_start"))


def age_cohorts(users: DataFrame, unknown_label: str | None = None) -> DataFrame:
    """Every reader with a cohort: 10-20, 21-30, 31-40, 41-50 (closed), else 51+.

    With ``unknown_label``, readers whose age is NULL or NaN get that label instead.
    """
    label = cohort(F.col("age"))
    if unknown_label is not None:
        label = F.when(present(F.col("age")), label).otherwise(F.lit(unknown_label))
    return users.select("user_id", "age", label.alias("cohort"))


def reader_age_distribution(users: DataFrame) -> DataFrame:
    """Readers with a valid age (10 to 100) per band."""
    return (
        valid_ages(users)
        .select(age_band(F.col("age")).alias("age_band"), band_start(F.col("age")).alias("band_start"))
        .groupBy("age_band", "band_start")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def age_band_rating_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Explicit rating volume, distinct raters and mean per band of readers with a valid age.

    Ratings are first reduced per reader, so the join to readers and the
    distinct-reader count both work on one row per reader.
    """
    per_user = explicit_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    banded = valid_ages(users).select(
        "user_id", age_band(F.col("age")).alias("age_band"), band_start(F.col("age")).alias("band_start")
    )
    return (
        per_user.join(banded, "user_id", "inner")
        .groupBy("age_band", "band_start")
        .agg(
            F.sum("n").cast("bigint").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_users"),
            (F.sum("s") / F.sum("n")).alias("avg_rating"),
        )
    )


def cohort_title_counts(ratings: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Present ratings per (cohort, title) over known readers of listed editions (zeros counted)."""
    ok = present(F.col("rating"))
    per_isbn = (
        ratings.join(users.select("user_id", cohort(F.col("age")).alias("cohort")), "user_id", "inner")
        .groupBy("cohort", "isbn")
        .agg(F.count(F.when(ok, F.lit(1))).alias("n"))
    )
    return (
        per_isbn.join(title_pairs(books), "isbn", "inner")
        .groupBy("cohort", "title")
        .agg(F.sum("n").cast("bigint").alias("n_ratings"))
    )


def cohort_top_titles(counts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most-rated titles per cohort, ties by title (NULL last).

    The rank filter against a literal lets Spark plan a ``WindowGroupLimit``
    that keeps only ``n`` rows per cohort in each map task before the shuffle,
    so a cohort never brings all of its titles into one task.
    """
    w = Window.partitionBy("cohort").orderBy(F.col("n_ratings").desc(), F.col("title").asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= F.lit(n))
        .select("cohort", "rank", "title", "n_ratings")
    )


def top_title_per_cohort(counts: DataFrame) -> DataFrame:
    """The single most-rated title of each cohort."""
    return cohort_top_titles(counts, 1).select("cohort", "title", "n_ratings")
