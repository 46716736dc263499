"""Title scores that allow for generous and harsh readers and for titles with few ratings.

A rating is taken as the overall mean plus an offset of the title and one of the reader.
The offsets minimise the squared errors plus ``shrink`` times their own squares, which
pulls the offsets of titles and readers with few ratings towards 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratings_engine.operators.prepare import title_pairs
from ratings_engine.sources import store

SHRINK = 10.0
#: Scores may be off by so much.
TOLERANCE = 2e-5


def whole_ratings(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """``(title, user_id, value)``: the mean of each reader's ratings of a title, over whole numbers from 1 to 10."""
    counted = ratings.where(F.col("rating").isin([float(r) for r in range(1, 11)]))
    per_edition = counted.groupBy("user_id", "isbn").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c"))
    titled = per_edition.join(title_pairs(books, keep_null_titles=False), "isbn")
    return titled.groupBy("title", "user_id").agg((F.sum("s") / F.sum("c")).alias("value"))


def adjusted_title_scores(values: DataFrame, work_dir: str, shrink: float = SHRINK, tolerance: float = TOLERANCE) -> DataFrame:
    """``(title, score, n_readers, avg_rating)`` for every title of ``values``.

    Readers' offsets are fitted to those of titles and the other way round, in turn.  Each
    turn also bounds how far the offsets still are from the minimum: what a title's
    equation is off by, over the least that the equations can weaken it.  The fit ends
    when that is within ``tolerance``.  ``shrink`` has to be above 0, or the offsets are not unique.

    Only offsets, one for each title, are stored between turns; a lost executor costs one turn.
    """
    if shrink <= 0:
        raise ValueError("shrink must be above 0")
    spark, weight = values.sparkSession, F.lit(float(shrink))
    values = store.store_and_reload(spark, values, f"{work_dir}/values")
    titles = values.groupBy("title").agg(F.count(F.lit(1)).alias("n_readers"), F.avg("value").alias("avg_rating"))
    # Numbers stand for titles in the fit, as titles can be long.
    titles = store.store_and_reload(spark, titles.withColumn("title_id", F.monotonically_increasing_id()), f"{work_dir}/titles")
    mean = values.agg(F.avg("value")).first()[0] or 0.0
    errors = values.join(titles.select("title", "title_id"), "title").select("title_id", "user_id", (F.col("value") - F.lit(mean)).alias("value"))
    errors = store.store_and_reload(spark, errors, f"{work_dir}/errors")
    offsets = titles.select("title_id", F.lit(0.0).alias("title_offset"))
    while True:
        readers = errors.join(offsets, "title_id").groupBy("user_id").agg(
            (F.sum(F.col("value") - F.col("title_offset")) / (F.count(F.lit(1)) + weight)).alias("reader_offset"),
            (F.lit(1.0) / (F.count(F.lit(1)) + weight)).alias("pull"),
        )
        fitted = errors.join(readers, "user_id").groupBy("title_id").agg(
            (F.sum(F.col("value") - F.col("reader_offset")) / (F.count(F.lit(1)) + weight)).alias("fitted"),
            ((F.count(F.lit(1)) + weight) / (weight * (F.sum("pull") + F.lit(1.0)))).alias("slack"),
        )
        moved = F.abs(F.col("fitted") - F.col("title_offset")) * F.col("slack")
        turn = Observation()
        fitted = fitted.join(offsets, "title_id").select("title_id", F.col("fitted").alias("title_offset"), moved.alias("off_by"))
        offsets = store.store_and_reload(spark, fitted.observe(turn, F.max("off_by").alias("off_by")), f"{work_dir}/offsets")
        if (turn.get["off_by"] or 0.0) <= tolerance:
            break
    return titles.join(offsets, "title_id").select("title", (F.lit(mean) + F.col("title_offset")).alias("score"), "n_readers", "avg_rating")
