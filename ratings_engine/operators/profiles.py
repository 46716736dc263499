"""Readers whose ratings are nearly the same, to screen out copied accounts.

Comparing all readers with each other is out of the question, so the search is a set
similarity join with *prefix filtering* (Chaudhuri et al., 2006): if each reader's
rated pairs are sorted from rare to common, two similar readers share one of
the first few.  Only readers that meet there are compared, and popular editions,
which everybody rates, hardly ever count among the first.  Readers with equal
profiles are compared once, and no profile is ever gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.operators import clusters
from ratings_engine.operators.prepare import explicit_ratings
from ratings_engine.sources import store

MIN_SIZE = 5
MIN_SIMILARITY = 0.8


def alike_profiles(entries: DataFrame, min_similarity: float) -> DataFrame:
    """``(u, v, similarity)`` for every two profiles that are at least so similar, ``u < v``.

    ``entries`` holds one row ``(node, size, item)`` for each item of each profile.
    """
    least = F.ceil(F.col("size") * F.lit(min_similarity) - F.lit(1e-9))
    shared = entries.groupBy("item").agg(F.count(F.lit(1)).alias("holders"))
    order = Window.partitionBy("node").orderBy("holders", "item")
    placed = entries.join(shared, "item").withColumn("place", F.row_number().over(order))
    first = placed.where((F.col("place") <= F.col("size") - least + 1) & (F.col("holders") > 1))
    left, right = (first.select("item", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "place"))) for side in ("u", "v"))
    # What both can still share from the first common item on has to be enough.
    possible = 1 + F.least(F.col("size_u") - F.col("place_u"), F.col("size_v") - F.col("place_v"))
    needed = F.lit(min_similarity / (1 + min_similarity)) * (F.col("size_u") + F.col("size_v")) - F.lit(1e-6)
    met = left.join(right, "item").where((F.col("node_u") < F.col("node_v")) & (possible >= needed)).select("node_u", "size_u", "node_v", "size_v").distinct()

    items_u, items_v = (entries.select(F.col("node").alias(f"node_{side}"), "item") for side in ("u", "v"))
    common = met.join(items_u, "node_u").join(items_v, ["node_v", "item"]).groupBy("node_u", "size_u", "node_v", "size_v").agg(F.count(F.lit(1)).alias("common"))
    similarity = F.col("common") / (F.col("size_u") + F.col("size_v") - F.col("common"))
    return common.select(F.col("node_u").alias("u"), F.col("node_v").alias("v"), similarity.alias("similarity")).where(F.col("similarity") >= F.lit(min_similarity))


def copied_rating_profiles(
    ratings: DataFrame, work_dir: str, min_size: int = MIN_SIZE, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """``(user_id, group_id, group_size, profile_size, similarity)`` for readers who are alike to another one.

    A profile is the set of distinct pairs of ISBN and explicit rating; those with fewer than
    ``min_size`` pairs are left out.  Two readers are alike when the pairs that both
    have are at least ``min_similarity`` of the pairs that either has.  Groups
    are connected over alike readers and named by their least id; ``similarity`` is that to the most
    similar other reader.  Intermediate tables go to ``work_dir``.
    """
    spark = ratings.sparkSession
    items = explicit_ratings(ratings).select("user_id", F.xxhash64("isbn", "rating").alias("item")).distinct()
    equal = ["size", "sum_a", "sum_b"]
    sums = [F.bit_xor(F.xxhash64(F.lit(i), "item")).alias(name) for i, name in enumerate(equal[1:])]
    sized = items.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"), *sums).where(F.col("size") >= F.lit(min_size))
    sized = store.store_and_reload(spark, sized, f"{work_dir}/sizes")
    profiles = sized.groupBy(*equal).agg(F.min("user_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    profiles = store.store_and_reload(spark, profiles, f"{work_dir}/profiles")
    entries = items.join(profiles.select(F.col("node").alias("user_id"), "size"), "user_id").withColumnRenamed("user_id", "node")
    entries = store.store_and_reload(spark, entries, f"{work_dir}/entries")
    links = store.store_and_reload(spark, alike_profiles(entries, min_similarity), f"{work_dir}/links")

    best = links.select(F.explode(F.array("u", "v")).alias("node"), "similarity").groupBy("node").agg(F.max("similarity").alias("similarity"))
    groups = clusters.least_members(links.select("u", "v"), f"{work_dir}/groups").select(F.col("u").alias("node"), F.col("v").alias("group_id"))
    alike = profiles.join(best, "node", "left").join(groups, "node", "left").where("copies > 1 or similarity is not null")
    alike = alike.withColumns({"group_id": F.coalesce("group_id", "node"), "similarity": F.when(F.col("copies") > 1, 1.0).otherwise(F.col("similarity"))})
    sizes = alike.groupBy("group_id").agg(F.sum("copies").alias("group_size"))
    return (
        sized.join(alike.select(*equal, "group_id", "similarity"), equal)
        .join(sizes, "group_id")
        .select("user_id", "group_id", "group_size", F.col("size").alias("profile_size"), "similarity")
    )
