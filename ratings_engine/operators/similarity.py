"""Exact cosine neighbours of items over sparse long-form vectors.

For cells ``v(a, u)``::

    norm(a)        = sqrt(sum over u of v(a, u)^2)
    distance(a, b) = max(0, 1 - sum over u of v(a, u) v(b, u) / (norm(a) norm(b)))

Items that share no feature are at distance 1.  The search never builds an
item-by-item product:

* Dot products come from a self-join of the cells on the feature (a reader),
  followed by a partial-then-final aggregation per item pair.  Norms ride on
  the cells, so pair rows never join back to a norm table.
* A feature held by many items yields ``d * (d - 1)`` pair rows in the task
  that owns it.  Features with more than ``max_items_per_task`` items are
  salted: their left cells are spread over ``ceil(d / max_items_per_task)``
  salts and their right cells replicated to each salt, which is exact and
  bounds the pairs any one task produces.
* The search for the nearest items never forms all pairs of a busy feature, one
  that more than ``busy_items`` items hold: by default, one with more pairs than
  the matrix has cells.  The other features give each item
  ``k`` neighbours and so a similarity to beat.  By the Cauchy-Schwarz
  inequality, busy features add no more to a pair than the product of the lengths
  of its two busy parts, so only pairs that can still win are worked out in
  full (:func:`likely_dots`).
* There, a task sums all pairs of its items, and is sent lists of the items that
  readers hold (:func:`listed_dots`).  The many pair rows are never shuffled.
* Ranking keeps the ``k`` best real pairs per item with a rank filter that
  Spark plans as ``WindowGroupLimit``.  Items at distance 1 are then padded
  from the first ``k + 1`` items in tie-break order: only the query itself
  and its real neighbours can use those up, so the padding never needs an
  all-pairs product.  This relies on non-negative cells, so the padded
  distance 1 is never beaten by a negative cosine.

Ties are broken on the distance rounded to 6 places, then by neighbour name,
so results do not depend on summation order or partitioning.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.operators.recommend import ordered_positions
from ratings_engine.sources import store

DEFAULT_K = 5
MAX_ITEMS_PER_TASK = 2000
BUSY_ITEMS = 1000
LEAST_GROUPS = 15
PAIRS_PER_GROUP = 3_000_000
ROUND_PLACES = 6
# Similarities closer than this can be equal once rounded, and then names decide.
TIE = 2e-6


def item_norms(cells: DataFrame, item: str = "title", value: str = "value") -> DataFrame:
    return cells.groupBy(item).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("norm"))


def item_vectors(
    cells: DataFrame, item: str = "title", feature: str = "user_id", value: str = "value", norms: DataFrame | None = None
) -> DataFrame:
    """Non-zero cells with their item's norm, ready for the cosine search.

    ``norms`` is :func:`item_norms` of the cells, for callers that stored it:
    a small stored table is sent to the cells instead of shuffling them.
    """
    nonzero = cells.where(F.col(value) != F.lit(0.0))
    norms = item_norms(nonzero, item, value) if norms is None else norms
    return nonzero.join(norms, item, "inner").select(item, feature, value, "norm")


def salted_vectors(vectors: DataFrame, feature: str = "user_id", max_items_per_task: int = MAX_ITEMS_PER_TASK) -> DataFrame:
    """Vectors with ``_salts``: how many tasks share the pairs of each feature's items.

    Only features with more than ``max_items_per_task`` items need several.  There is at most
    one of them for that many cells, so they are sent to the vectors, which stay where they are.
    """
    if "_salts" in vectors.columns:
        return vectors
    degrees = vectors.groupBy(feature).agg(F.count(F.lit(1)).alias("_items")).where(F.col("_items") > F.lit(max_items_per_task))
    crowded = degrees.select(feature, F.ceil(F.col("_items") / F.lit(max_items_per_task)).cast("int").alias("_salts"))
    known = vectors.where(F.col(feature).isNotNull())
    return known.join(F.broadcast(crowded), feature, "left").withColumn("_salts", F.coalesce("_salts", F.lit(1)))


def pair_dots(
    vectors: DataFrame,
    queries: DataFrame | None = None,
    item: str = "title",
    feature: str = "user_id",
    value: str = "value",
    max_items_per_task: int = MAX_ITEMS_PER_TASK,
    both_directions: bool = True,
    norms: bool = True,
) -> DataFrame:
    """Dot products of item pairs that share a feature: ``(a, b, dot, norm_a, norm_b)``.

    ``vectors`` is the output of :func:`item_vectors`, optionally already
    passed through :func:`salted_vectors` and stored.  Without ``queries``
    every ordered pair is returned, computed once per unordered pair and
    mirrored.  With ``queries`` (a frame with an ``item`` column) only pairs
    with a query item are computed: ``(query, other)`` rows, plus the mirrored
    rows when ``both_directions`` is set.  With ``both_directions=False`` a
    pair of two queries (without ``queries``, any pair) appears once, in one direction.
    ``norms=False`` leaves out the norms, for vectors of length 1.
    """
    salted = salted_vectors(vectors, feature, max_items_per_task)
    right = salted.select(
        F.col(item).alias("b"),
        F.col(feature).alias("_f"),
        F.col(value).alias("vb"),
        F.col("norm").alias("norm_b"),
        F.explode(F.sequence(F.lit(0), F.col("_salts") - F.lit(1))).alias("_salt"),
    )
    if queries is None:
        left_rows = salted
        cond = F.col("a") < F.col("b")
    else:
        asked = queries.select(F.col(item)).distinct()
        left_rows = salted.join(asked, item, "left_semi")
        flags = asked.select(F.col(item).alias("b"), F.lit(True).alias("_bq"))
        right = right.join(flags, "b", "left")
        # A pair of two queries is computed once (a < b); a query with any other item once.
        cond = (F.col("a") != F.col("b")) & (F.col("_bq").isNull() | (F.col("a") < F.col("b")))
    left = left_rows.select(
        F.col(item).alias("a"),
        F.col(feature).alias("_f"),
        F.col(value).alias("va"),
        F.col("norm").alias("norm_a"),
        F.pmod(F.xxhash64(F.col(item)), F.col("_salts")).cast("int").alias("_salt"),
    )
    # The join multiplies rows (d * d per reader), so its partition count must
    # not be shrunk from the size of its inputs: both sides are hash-partitioned
    # on the join keys into the configured number of shuffle partitions, which
    # adaptive execution leaves as it is, and the join reuses that partitioning.
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = left.repartition(n, "_f", "_salt")
    right = right.repartition(n, "_f", "_salt")
    sides = [F.first(c).alias(c) for c in ("norm_a", "norm_b") if norms]
    dots = left.join(right, ["_f", "_salt"], "inner").where(cond).groupBy("a", "b").agg(F.sum(F.col("va") * F.col("vb")).alias("dot"), *sides)
    if not both_directions:
        return dots
    both = dots.unionByName(mirrored(dots))
    if queries is None:
        return both
    # Keep the rows whose first item is a query.
    return both.join(queries.select(F.col(item).alias("a")).distinct(), "a", "left_semi")


def mirrored(dots: DataFrame) -> DataFrame:
    """The same pairs with their sides swapped."""
    swap = {"a": "b", "b": "a", "norm_a": "norm_b", "norm_b": "norm_a"}
    return dots.select(*[F.col(swap.get(c, c)).alias(c) for c in dots.columns])


def distances(dots: DataFrame) -> DataFrame:
    """Cosine distance of each pair, clamped at 0; a zero norm gives distance 1."""
    sim = F.coalesce(F.try_divide(F.col("dot"), F.col("norm_a") * F.col("norm_b")), F.lit(0.0))
    return dots.select("a", "b", F.greatest(F.lit(0.0), F.lit(1.0) - sim).alias("distance"))


def _rank_window() -> Window:
    return Window.partitionBy("a").orderBy(F.round("distance", ROUND_PLACES), F.col("b"))


def top_k(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows per item; the literal bound is planned as a ``WindowGroupLimit``."""
    return pairs.withColumn("rank", F.row_number().over(_rank_window())).where(F.col("rank") <= F.lit(k))


def nearest_from_dots(
    items: DataFrame,
    dots: DataFrame,
    k: int = DEFAULT_K,
    queries: DataFrame | None = None,
    item: str = "title",
) -> DataFrame:
    """Rank neighbours from pair dot products (:func:`pair_dots`), padding with distance-1 items."""
    return nearest_from_distances(items, distances(dots), k, queries, item)


def nearest_from_distances(
    items: DataFrame, pairs: DataFrame, k: int = DEFAULT_K, queries: DataFrame | None = None, item: str = "title"
) -> DataFrame:
    """Rank neighbours from ``(a, b, distance)``, padding with distance-1 items."""
    real = top_k(pairs, k).select("a", "b", "distance")

    # The first k + 1 items in tie-break order: a bounded list (k + 1 names)
    # that pads every query with distance-1 candidates without a product.
    first = [r[0] for r in items.select(item).distinct().orderBy(item).limit(k + 1).collect()]
    targets = items.select(F.col(item).alias("a")).distinct()
    if queries is not None:
        targets = targets.join(queries.select(F.col(item).alias("a")).distinct(), "a", "left_semi")
    if first:
        padding = (
            targets.select("a", F.explode(F.array(*[F.lit(t) for t in first])).alias("b"))
            .where(F.col("a") != F.col("b"))
            .withColumn("distance", F.lit(1.0))
        )
        candidates = real.unionByName(padding).groupBy("a", "b").agg(F.min("distance").alias("distance"))
    else:
        candidates = real
    return top_k(candidates, k).select(
        F.col("a").alias(item),
        F.col("rank").cast("bigint").alias("rank"),
        F.col("b").alias("neighbour"),
        "distance",
    )


def listed_dots(units: DataFrame, queries: DataFrame | None = None) -> DataFrame:
    """``(a, b, dot)``: what :func:`pair_dots` gives in one direction for numbered items, without a shuffle of pairs.

    Items are dealt into groups, each for one task.  For every feature, a group is sent the list
    of items that its own ones are paired with.  Of two groups, the one from which the other is less than
    half way round has their pairs, so each pair is summed once, in one place.  With ``queries``, pairs of
    a query item and another one belong to the group of the query.
    """
    spark = units.sparkSession
    known = units.where(F.col("feature").isNotNull()).select("item", "feature", "value")
    if queries is None:
        known = known.withColumn("asked", F.lit(True))
    else:
        flags = queries.select("item", F.lit(True).alias("asked")).distinct()
        known = known.join(flags, "item", "left").withColumn("asked", F.coalesce("asked", F.lit(False)))
    held = F.sort_array(F.collect_list(F.struct("item", "value", "asked"))).alias("held")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = known.repartition(n, "feature").groupBy("feature").agg(held).where(F.size("held") > 1).select("held")
    lists = store.store_and_reload(spark, lists, f"{store.work_root(spark)}/similar_pairs/lists")
    n_pairs = lists.agg(F.sum(F.size("held").cast("bigint") * (F.size("held") - 1) / 2)).first()[0] or 0
    groups = max(LEAST_GROUPS, int(n_pairs / PAIRS_PER_GROUP)) | 1  # an odd number has no group just half way round

    def ahead(x):
        return F.pmod(x["item"] - F.col("group"), F.lit(groups))

    asked = F.filter("held", lambda x: x["asked"])
    dealt = lists.select("held", F.explode(F.array_distinct(F.transform(asked, lambda x: F.pmod(x["item"], F.lit(groups))))).alias("group"))
    own = F.filter("held", lambda x: x["asked"] & (ahead(x) == 0))
    others = F.filter("held", lambda x: ~x["asked"] | ahead(x).between(1, groups // 2))
    dealt = dealt.select("group", F.size(own).alias("n_own"), F.concat(own, others).alias("held"))
    sent = dealt.select("group", "n_own", F.col("held.item").alias("items"), F.col("held.value").alias("values")).repartitionById(groups, F.col("group"))
    # The own items come first and in order, so each pair of two is met once, the smaller one on the left.
    # No list is empty.  The outer form only keeps Spark from testing that, which would filter each list again.
    left = sent.select("*", F.posexplode_outer("items").alias("i", "a")).where(F.col("i") < F.col("n_own"))
    both = left.select("group", "i", "a", F.col("values")[F.col("i")].alias("va"), "values", F.posexplode_outer("items").alias("j", "b")).where(F.col("j") > F.col("i"))
    return both.groupBy("group", "a", "b").agg(F.sum(F.col("va") * F.col("values")[F.col("j")]).alias("dot")).select("a", "b", "dot")


def likely_dots(units: DataFrame, busy: DataFrame, k: int, queries: DataFrame | None = None) -> DataFrame:
    """``(a, b, dot)``: the similarity of every pair that can be among the ``k`` nearest of ``a``.

    ``units`` holds ``(item, feature, value, norm)`` of vectors whose items are numbered in
    tie-break order; without ``norm`` their length is 1.  ``busy`` holds the features that too
    many items hold to form all their pairs.

    Pairs are summed from the values as they are and divided by the norms afterwards: sums of
    whole ratings take far less room than those of fractions.  What is known of each item is
    stored, so that it can be sent to the pairs and these are shuffled only to be summed.
    """
    spark = units.sparkSession
    work_dir = f"{store.work_root(spark)}/similar_pairs"
    if "norm" not in units.columns:
        units = units.withColumn("norm", F.lit(1.0))
    share = F.col("value") / F.col("norm")
    many = units.join(busy, "feature", "left_semi").select("item", "feature", share.alias("value"))
    many = store.store_and_reload(spark, many, f"{work_dir}/busy")
    reach = many.groupBy("item").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("reach"))
    sides = units.groupBy("item").agg(F.first("norm").alias("norm")).join(reach, "item", "left")
    sides = store.store_and_reload(spark, sides.select("item", "norm", F.coalesce("reach", F.lit(0.0)).alias("reach")), f"{work_dir}/sides")
    path = store.write_snapshot(listed_dots(units.join(busy, "feature", "left_anti"), queries), f"{work_dir}/pairs")
    side_a, side_b = (sides.select(F.col("item").alias(x), F.col("norm").alias(f"norm_{x}"), F.col("reach").alias(f"reach_{x}")) for x in "ab")
    once = spark.read.parquet(path).join(side_a, "a").join(side_b, "b")
    once = once.select("a", "b", (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("dot"), (F.col("reach_a") * F.col("reach_b")).alias("within"))
    pairs = once.unionByName(mirrored(once))
    targets = sides.select(F.col("item").alias("a"), "reach")
    if queries is not None:
        targets = store.store_and_reload(spark, targets.join(queries.select(F.col("item").alias("a")), "a", "left_semi"), f"{work_dir}/targets")
        pairs = pairs.join(targets.select("a"), "a", "left_semi")

    # What a neighbour has to reach; busy features add at most ``within`` to a pair.
    best = pairs.withColumn("n", F.row_number().over(Window.partitionBy("a").orderBy(F.col("dot").desc()))).where(F.col("n") <= F.lit(k))
    to_beat = best.groupBy("a").agg(F.when(F.count(F.lit(1)) == F.lit(k), F.min("dot")).alias("to_beat"))
    limits = targets.join(to_beat, "a", "left").select("a", (F.coalesce("to_beat", F.lit(0.0)) - F.lit(TIE)).alias("to_beat"), "reach")
    limits = store.store_and_reload(spark, limits, f"{work_dir}/limits")
    near = pairs.join(limits.select("a", "to_beat"), "a").where(F.col("dot") + F.col("within") >= F.col("to_beat")).select("a", "b", "dot")

    # Pairs that only busy features link, for the items where these alone can be enough.
    farthest = sides.agg(F.max("reach")).first()[0] or 0.0
    open_items = limits.where((F.col("reach") > 0) & (F.col("reach") * F.lit(farthest) >= F.col("to_beat")))
    salted = salted_vectors(many, "feature")
    left = open_items.join(salted.withColumnRenamed("item", "a"), "a").withColumn("_salt", F.pmod(F.xxhash64("a"), F.col("_salts")).cast("int"))
    right = salted.withColumnRenamed("item", "b").join(side_b, "b").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - F.lit(1))))
    met = left.select("a", "to_beat", "reach", "feature", "_salt").join(right.select("b", "reach_b", "feature", "_salt"), ["feature", "_salt"])
    far = met.where((F.col("a") != F.col("b")) & (F.col("reach") * F.col("reach_b") >= F.col("to_beat"))).select("a", "b", F.lit(0.0).alias("dot"))
    chosen = near.unionByName(far).groupBy("a", "b").agg(F.max("dot").alias("dot"))
    chosen = store.store_and_reload(spark, chosen, f"{work_dir}/chosen")
    store.remove_snapshot(spark, path)

    own = many.select(F.col("item").alias("a"), "feature", F.col("value").alias("own"))
    others = many.select(F.col("item").alias("b"), "feature", F.col("value").alias("other"))
    more = chosen.select("a", "b").join(own, "a").join(others, ["b", "feature"]).select("a", "b", (F.col("own") * F.col("other")).alias("dot"))
    return chosen.unionByName(more).groupBy("a", "b").agg(F.sum("dot").alias("dot"))


def numbered_units(
    vectors: DataFrame, items: DataFrame, item: str = "title", feature: str = "user_id", value: str = "value"
) -> tuple[DataFrame, DataFrame]:
    """Items numbered in tie-break order, and ``(item, feature, value, norm, _salts)`` of their vectors.

    Numbers instead of names keep the many pair rows short.  Both tables are stored.
    """
    spark = vectors.sparkSession
    work_dir = f"{store.work_root(spark)}/similar_pairs"
    numbers = ordered_positions(items, item).select(item, F.col("position").cast("int").alias("item"))
    numbers = store.store_and_reload(spark, numbers, f"{work_dir}/numbers")
    units = salted_vectors(vectors, feature).join(numbers, item)
    units = units.select("item", F.col(feature).alias("feature"), F.col(value).alias("value"), "norm", "_salts")
    return numbers, store.store_and_reload(spark, units, f"{work_dir}/units")


def nearest(
    items: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_K,
    queries: DataFrame | None = None,
    item: str = "title",
    feature: str = "user_id",
    value: str = "value",
    max_items_per_task: int = MAX_ITEMS_PER_TASK,
    busy_items: int | None = None,
) -> DataFrame:
    """The ``min(k, n_items - 1)`` nearest other items of each (query) item.

    ``items`` lists every item of the matrix, zero vectors included;
    ``vectors`` is :func:`item_vectors` of the same matrix.  Returns
    ``(item, rank, neighbour, distance)`` with ``rank`` from 1.
    """
    degrees = vectors.groupBy(F.col(feature).alias("feature")).count()
    most, n_cells = degrees.agg(F.max("count"), F.sum("count")).first()
    if busy_items is None:
        busy_items = max(BUSY_ITEMS, isqrt(n_cells or 0))
    if (most or 0) <= busy_items:
        return nearest_from_dots(items, pair_dots(vectors, queries, item, feature, value, max_items_per_task), k, queries, item)
    numbers, units = numbered_units(vectors, items, item, feature, value)
    busy = degrees.where(F.col("count") > F.lit(busy_items)).select("feature")
    busy = store.store_and_reload(busy.sparkSession, busy, f"{store.work_root(busy.sparkSession)}/similar_pairs/busy_features")
    asked = None if queries is None else numbers.join(queries.select(item), item, "left_semi").select("item")
    dots = likely_dots(units, busy, k, asked).withColumns({"norm_a": F.lit(1.0), "norm_b": F.lit(1.0)})
    found = nearest_from_dots(numbers.select("item"), dots, k, asked, "item")
    names = numbers.select(F.col(item).alias("_name"), F.col("item").alias("neighbour"))
    named = found.join(numbers, "item").join(names, "neighbour")
    return named.select(item, "rank", F.col("_name").alias("neighbour"), "distance")


def cosine_distances(vectors: DataFrame, item: str = "title", feature: str = "user_id", value: str = "value") -> DataFrame:
    """Distance of every ordered pair of distinct items that share a feature.

    The rows can grow with the square of the items, so pairs are summed, named and mirrored in the task that makes them.
    """
    spark = vectors.sparkSession
    numbers, units = numbered_units(vectors, vectors, item, feature, value)
    norms = units.groupBy("item").agg(F.first("norm").alias("norm"))
    sides = store.store_and_reload(spark, numbers.join(norms, "item").select("item", F.col(item).alias("name"), "norm"), f"{store.work_root(spark)}/similar_pairs/names")
    side_a, side_b = (sides.select(F.col("item").alias(x), F.col("name").alias(f"name_{x}"), F.col("norm").alias(f"norm_{x}")) for x in "ab")
    named = listed_dots(units).join(side_a, "a").join(side_b, "b").select(F.col("name_a").alias("a"), F.col("name_b").alias("b"), "dot", "norm_a", "norm_b")
    d = distances(named)
    ways = F.array(*[F.struct(F.col(x).alias(f"{item}_a"), F.col(y).alias(f"{item}_b"), "distance") for x, y in ("ab", "ba")])
    return d.select(F.inline(ways))
