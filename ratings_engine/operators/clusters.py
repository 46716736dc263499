"""Connected components of the nearest-neighbour graph, by alternating large-star and small-star rounds.

The algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014) rewrites the edge set until it no longer changes: every
component is then a star around its least node.  Each round is a few aggregations and joins on the
edge list, never a per-component collection, and converges in a number of
rounds that grows with the logarithm of the component size.  Edges are
stored after each round (a reliable checkpoint in the shared folder) so the
lineage stays short and a lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.sources import store


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its closed neighbourhood."""
    sym = _symmetric(edges)
    least = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return sym.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    sym = _symmetric(edges)
    lower = sym.where(F.col("v") < F.col("u"))
    least = lower.groupBy("u").agg(F.min("v").alias("m"))
    linked = lower.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Edge count and order-independent hash sum: equal for equal edge sets, so a cheap change test."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def _checkpointed(df: DataFrame, work_dir: str | None) -> DataFrame:
    """Cut the lineage: a Parquet snapshot in ``work_dir``, else a reliable checkpoint."""
    if work_dir is None:
        return df.checkpoint()
    return store.store_and_reload(df.sparkSession, df, work_dir)


def least_members(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``(u, v)``: for every node that is not the least of its component, that least node.

    ``edges`` holds undirected links as columns ``u`` and ``v``.  Each round's
    edges are stored in ``work_dir`` (a shared folder) when given, else
    checkpointed.
    """
    current = _checkpointed(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct(), work_dir)
    signature, stable = _signature(current), False
    while not stable:
        nxt = _checkpointed(small_star(large_star(current)), work_dir)
        nxt_signature = _signature(nxt)
        stable = nxt_signature == signature and _same(nxt, current)
        current, signature = nxt, nxt_signature
    return current


def components(nodes: DataFrame, edges: DataFrame, node: str = "title", work_dir: str | None = None) -> DataFrame:
    """``(node, cluster, size)``: cluster is the least node of the component, size its node count.

    Nodes without an edge form their own cluster; see :func:`least_members`.
    """
    parent = least_members(edges, work_dir).select(F.col("u").alias(node), F.col("v").alias("cluster"))
    labelled = (
        nodes.select(node)
        .distinct()
        .join(parent, node, "left")
        .select(node, F.coalesce(F.col("cluster"), F.col(node)).alias("cluster"))
    )
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "cluster").select(node, "cluster", "size")
