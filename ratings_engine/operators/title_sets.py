"""Titles that readers of given titles also rated, from frequent sets grown one title at a time.

A set can only be frequent if all its parts are, so each step joins the frequent sets of a
reader that differ in their last title.  The few readers with the most titles would yield
nearly all pairs of titles.  They are left out of these joins, which then keep every set that
these readers could still make frequent, and are counted for the sets kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.operators.recommend import ordered_positions
from ratings_engine.sources import store

MIN_READERS = 50
BUSY_TITLES = 500


def frequent_title_sets(rated: DataFrame, work_dir: str, min_readers: int = MIN_READERS, busy_titles: int = BUSY_TITLES) -> DataFrame:
    """``(titles, n_readers)``: every set of titles that at least ``min_readers`` readers have all rated.

    ``rated`` holds distinct ``(user_id, title)`` rows.  Titles with fewer readers are
    dropped first.  At most half of ``min_readers`` readers, those with the most and more than
    ``busy_titles`` titles, are counted apart.
    """
    spark = rated.sparkSession

    def keep(df: DataFrame, part: str) -> DataFrame:
        return store.store_and_reload(spark, df, f"{work_dir}_{part}")

    counts = keep(rated.groupBy("title").agg(F.count(F.lit(1)).alias("n_readers")).where(F.col("n_readers") >= F.lit(min_readers)), "counts")
    numbers = keep(ordered_positions(counts, "title").select("title", F.col("position").cast("int").alias("last")), "numbers")
    held = keep(rated.join(numbers, "title").select("user_id", F.array().cast("array<int>").alias("given"), "last"), "held")
    sizes = held.groupBy("user_id").count().where(F.col("count") > F.lit(busy_titles))
    busy = [r.user_id for r in sizes.orderBy(F.col("count").desc(), "user_id").limit(min_readers // 2).collect()]
    apart = held.where(F.col("user_id").isin(busy)).select("user_id", F.col("last").alias("title_no"))
    members = held.where(~F.col("user_id").isin(busy))

    found, size = None, 1
    while True:
        size += 1
        other = members.select("user_id", "given", F.col("last").alias("next"))
        grown = members.join(other, ["user_id", "given"]).where(F.col("last") < F.col("next"))
        grown = grown.select("user_id", F.concat("given", F.array("last")).alias("given"), F.col("next").alias("last"))
        likely = grown.groupBy("given", "last").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= F.lit(min_readers - len(busy)))
        if busy:
            likely = keep(likely, "likely")
            each = likely.select("given", "last", F.explode(F.concat("given", F.array("last"))).alias("title_no")).join(apart, "title_no")
            whole = each.groupBy("given", "last", "user_id").count().where(F.col("count") == F.lit(size))
            more = whole.groupBy("given", "last").agg(F.count(F.lit(1)).alias("n"))
            likely = likely.unionByName(more).groupBy("given", "last").agg(F.sum("n").alias("n"))
        sets = keep(likely.where(F.col("n") >= F.lit(min_readers)), "sets")
        found = sets if found is None else found.unionByName(sets)
        # A set of one title more has as many parts of this size as it has titles.
        if sets.count() <= size:
            break
        members = keep(grown.join(sets.select("given", "last"), ["given", "last"], "left_semi"), "members")

    each = found.select(F.concat("given", F.array("last")).alias("set"), F.col("n").alias("n_readers"))
    named = each.withColumn("last", F.explode("set")).join(numbers, "last").groupBy("set", "n_readers").agg(F.array_sort(F.collect_list("title")).alias("titles"))
    return counts.select(F.array("title").alias("titles"), "n_readers").unionByName(named.select("titles", "n_readers"))


def also_rated_titles(rated: DataFrame, work_dir: str, min_readers: int = MIN_READERS) -> DataFrame:
    """``(given, also_rated, n_readers, share, lift)`` for each title of every frequent set, given the others.

    ``share`` is the part of the readers of ``given`` who also rated the title, and ``lift`` how
    many times that exceeds its part of all readers.
    """
    spark = rated.sparkSession
    sets = store.store_and_reload(spark, frequent_title_sets(rated, work_dir, min_readers), work_dir)
    total = rated.select("user_id").distinct().count()
    split = sets.where(F.size("titles") > 1).withColumn("also_rated", F.explode("titles"))
    split = split.withColumn("given", F.array_remove("titles", F.col("also_rated"))).drop("titles")
    givens = sets.select(F.col("titles").alias("given"), F.col("n_readers").alias("n_given"))
    singles = sets.where(F.size("titles") == 1).select(F.col("titles")[0].alias("also_rated"), F.col("n_readers").alias("n_title"))
    share = F.col("n_readers") / F.col("n_given")
    joined = split.join(givens, "given").join(singles, "also_rated")
    return joined.select("given", "also_rated", "n_readers", share.alias("share"), (share * F.lit(total) / F.col("n_title")).alias("lift"))
