"""The popular-title rating matrix and its size and count summaries.

The matrix is kept in long form, one row per non-empty cell ``(title,
user_id, value)``; a missing cell stands for 0.  Few readers rate an edition
twice, so rating rows get their title first and are summed once, per cell.  The
per-title count ``n(t)`` is the sum of the cells' row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.functions.columns import parse_year
from ratings_engine.operators.prepare import explicit_ratings, title_pairs, titled_explicit_ratings

DEFAULT_MIN_RATINGS = 250


def cell_sums(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Per (title, user_id): sum ``s`` and number ``c`` of explicit rating rows, every title."""
    rated = titled_explicit_ratings(ratings, books)
    return rated.groupBy("title", "user_id").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c"))


def counts_from_cells(cells: DataFrame) -> DataFrame:
    """``n(t)``: explicit rating rows per title, repeats and editions counted."""
    return cells.groupBy("title").agg(F.sum("c").cast("bigint").alias("n_ratings"))


def rating_counts(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Explicit rating rows per non-NULL title (rows, not distinct readers)."""
    per_isbn = explicit_ratings(ratings).groupBy("isbn").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_isbn.join(title_pairs(books, keep_null_titles=False), "isbn", "inner")
        .groupBy("title")
        .agg(F.sum("n").cast("bigint").alias("n_ratings"))
    )


def popular_titles(counts: DataFrame, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """Titles with at least ``min_ratings`` explicit rating rows (inclusive)."""
    return counts.where(F.col("n_ratings") >= F.lit(min_ratings))


def attach_rating_counts(rows: DataFrame, counts: DataFrame, how: str = "inner") -> DataFrame:
    """Each titled explicit rating row with its title's count; ``how="left"`` keeps rows of titles without one."""
    return rows.join(counts, "title", how).select("user_id", "isbn", "title", "rating", "n_ratings")


def popular_ratings(ratings: DataFrame, books: DataFrame, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """Titled explicit rating rows of popular titles, each with its title's count."""
    counts = popular_titles(rating_counts(ratings, books), min_ratings)
    return attach_rating_counts(titled_explicit_ratings(ratings, books), counts)


def matrix_from_cells(cells: DataFrame, popular: DataFrame) -> DataFrame:
    """Cells of popular titles: the mean of each reader's rows for the title."""
    return cells.join(popular.select("title"), "title", "left_semi").select(
        "title", "user_id", (F.col("s") / F.col("c")).alias("value")
    )


def rating_matrix(ratings: DataFrame, books: DataFrame, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """Sparse title-by-reader matrix of popular titles: ``(title, user_id, value)``."""
    cells = cell_sums(ratings, books)
    return matrix_from_cells(cells, popular_titles(counts_from_cells(cells), min_ratings))


def wide_matrix(matrix: DataFrame, readers: list[int]) -> DataFrame:
    """One row per title with a column for each of the given readers, 0 where they have not rated it.

    The readers are named in advance, so their number, not that of all readers, bounds the columns.
    """
    columns = {r: F.coalesce(F.max(F.when(F.col("user_id") == F.lit(r), F.col("value"))), F.lit(0.0)).alias(str(r)) for r in readers}
    return matrix.groupBy("title").agg(*columns.values()) if columns else matrix.select("title").distinct()


def matrix_shape(matrix: DataFrame) -> DataFrame:
    """One row: popular titles, distinct readers and cells of the matrix."""
    return matrix.agg(
        F.count_distinct("title").alias("n_titles"),
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def count_summary(counts: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of ``n_ratings``.

    Exact quartiles interpolate linearly between order statistics; the
    aggregate buffers one entry per distinct count value, not per title.
    ``approx=True`` uses a bounded-memory quantile sketch instead.
    """
    n = F.col("n_ratings").cast("double")
    if approx:
        q = F.percentile_approx(n, [0.25, 0.5, 0.75], accuracy)
    else:
        q = F.percentile(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return counts.agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.avg(n).alias("mean"),
        F.stddev_samp(n).alias("stddev"),
        F.min(n).alias("min"),
        q.alias("_q"),
        F.max(n).alias("max"),
    ).select(
        "n_titles",
        "mean",
        "stddev",
        "min",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
        "max",
    )


SWEEP_THRESHOLDS = (10, 25, 50, 100, 250, 500, 1000)


def _by_threshold(agg_row: DataFrame, thresholds, fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with a column per (metric, threshold) into one row per threshold."""
    rows = [
        F.struct(
            F.lit(m).cast("bigint").alias("min_ratings"),
            *[F.coalesce(F.col(f"{prefix}{m}"), F.lit(0)).cast("bigint").alias(name) for name, prefix in fields.items()],
        )
        for m in thresholds
    ]
    return agg_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def at_least(c, m: int):
    return c >= F.lit(m)


def threshold_sweep(cells: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Matrix size for several popularity thresholds in one pass over the cells.

    Each cell carries its title's count; a reader belongs to the matrix of a
    threshold when the largest count among the reader's titles reaches it, so
    no threshold needs its own scan.
    """
    counts = counts_from_cells(cells)
    tagged = cells.join(counts, "title", "inner")
    per_title = counts.agg(
        *[F.count(F.when(at_least(F.col("n_ratings"), m), F.lit(1))).alias(f"t{m}") for m in thresholds],
        *[F.sum(F.when(at_least(F.col("n_ratings"), m), F.col("n_ratings"))).alias(f"r{m}") for m in thresholds],
    )
    per_cell = tagged.agg(
        *[F.count(F.when(at_least(F.col("n_ratings"), m), F.lit(1))).alias(f"c{m}") for m in thresholds]
    )
    per_user = (
        tagged.groupBy("user_id")
        .agg(F.max("n_ratings").alias("top"))
        .agg(*[F.count(F.when(at_least(F.col("top"), m), F.lit(1))).alias(f"u{m}") for m in thresholds])
    )
    return (
        _by_threshold(per_title, thresholds, {"n_titles": "t", "n_ratings": "r"})
        .join(_by_threshold(per_user, thresholds, {"n_users": "u"}), "min_ratings")
        .join(_by_threshold(per_cell, thresholds, {"n_cells": "c"}), "min_ratings")
        .select("min_ratings", "n_titles", "n_ratings", "n_users", "n_cells")
    )


def attribute_matrix(books: DataFrame, feature: str = "isbn") -> DataFrame:
    """Cells of mean parsed publication year (0 when no year parses), by title and one catalogue column."""
    return (
        books.where(F.col("title").isNotNull())
        .groupBy("title", feature)
        .agg(F.coalesce(F.avg(parse_year(F.col("year_of_publication"))), F.lit(0.0)).alias("value"))
    )
