"""Near-duplicate vectors, found through the reference points they lie nearest to.

Two vectors of one label are linked when their cosine is at least 0.93.

1. Some vectors, kept apart from each other, serve as *reference points*.  Every
   vector is described by the five nearest ones, in a fixed order of the points.
2. Inverted lists hold the vectors of each reference point.  Two vectors that share
   at least two points meet in a list of one of their first four, so each vector is
   entered four times.
3. Within a list, shared points are counted, and pairs that share two are verified
   by their cosine.  A pair that meets in several lists counts in the first one only.

Equal vectors are compared once, however many copies there are.  Long lists are cut
into blocks, and every two blocks meet in a task of their own.  A task returns the
number of links of each vector and enough links to connect its groups, never all
pairs.  Similar vectors almost always share two points, but not by necessity: links
can be missed, and none is invented.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_engine.llm.stored import stored
from ratings_engine.operators import clusters
from ratings_engine.sources import store

COSINE = 0.93
NEAREST = 5
SHARED = 2
#: There are as many reference points as the square root of the number of vectors, within these bounds.
POINTS = (64, 16384)
#: Points with a higher cosine stand for the same place, so only one of them is used.
APART = 0.7
#: Most vectors in a block of an inverted list.
BLOCK = 2048


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def reference_points(vectors: DataFrame) -> np.ndarray:
    """Unit vectors drawn by a hash of their id; the shorter ones are filled up with zeros."""
    low, high = POINTS
    n = min(high, max(low, math.isqrt(vectors.count())))
    drawn = [r.vector for r in vectors.orderBy(F.xxhash64("id"), "id", "vector").limit(n).select("vector").collect()]
    points = np.zeros((len(drawn), max(map(len, drawn), default=0)))
    for row, vector in zip(points, drawn):
        row[: len(vector)] = np.array(vector, np.float64) / np.abs(vector).max()
    points /= np.sqrt(np.einsum("ij,ij->i", points, points))[:, None]
    apart = []
    for i, point in enumerate(points):
        if not apart or (points[apart] @ point).max() < APART:
            apart.append(i)
    return points[apart]


def _describe(points: np.ndarray):
    """Add to each vector the numbers of its nearest reference points, ascending."""
    n = min(NEAREST, len(points))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            nearest = np.zeros((len(widths), n), np.int32)
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                rows = unit_rows(batch.column("vector").take(pa.array(own)), width)
                common = min(int(width), points.shape[1])
                for part in np.array_split(np.arange(len(own)), len(own) // 1024 + 1):
                    near = rows[part, :common] @ points[:, :common].T
                    nearest[own[part]] = np.sort(np.argsort(-near, axis=1, kind="stable")[:, :n], axis=1)
            ends = pa.array(np.arange(0, nearest.size + 1, n, dtype=np.int32))
            described = pa.ListArray.from_arrays(ends, pa.array(nearest.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, described], names=[*batch.schema.names, "points"])

    return describe


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each member's connected group."""
    first = np.where(linked.any(axis=1), -1, np.arange(len(linked)))
    for i in range(len(linked)):
        front = np.array([i]) if first[i] < 0 else np.zeros(0, np.int64)
        while len(front):
            first[front] = i
            front = np.flatnonzero(linked[front].any(axis=0) & (first < 0))
    return first


def _compare(cosine: float, shared: int):
    def compare(key: tuple, members: pa.Table) -> pa.Table:
        width, point, low, high = (key[i].as_py() for i in (1, 2, 3, 4))
        members = members.combine_chunks()
        node, copies, block = (members.column(c).to_numpy() for c in ("node", "copies", "block"))
        rows = unit_rows(members.column("vector").combine_chunks(), width)
        points = members.column("points").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        common = np.zeros((len(left), len(right)), np.int8)
        earlier = np.zeros(common.shape, bool)
        for a in points[left].T:
            for b in points[right].T:
                same = a[:, None] == b
                common += same
                earlier |= same & (a < point)[:, None]
        linked = np.zeros((len(rows), len(rows)), bool)
        linked[np.ix_(left, right)] = (common >= shared) & ~earlier & (rows[left] @ rows[right].T >= cosine)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(some, some)]
        return pa.table({"node": node[some], "n_links": (linked @ copies[some]).astype(np.int64), "other": node[some][first_reached(linked)]})

    return compare


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null or zero, and all components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = COSINE
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other rows that a row is linked with, ``component_id`` is
    the least id reachable over links, and ``kept`` marks the rows with that id.
    Rows without an id or a label link with nothing, nor do vectors that are null,
    empty or zero, or hold a null or non-finite component.  Vectors of different
    lengths are never linked.  Rows that repeat an id are linked as separate rows.
    Ids must be integers; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = comparable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull()
    keys = {"width": F.size("vector"), "hash_a": F.xxhash64("vector"), "hash_b": F.xxhash64(F.lit(1), "vector")}
    known = rows.where(usable).withColumns(keys)
    equal = ["label", *keys]
    points = reference_points(known)
    if not len(points):
        return _report(rows.select("id").withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("id")}), id_col)

    single = known.groupBy(*equal).agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    described = T.StructType([*single.schema.fields, T.StructField("points", T.ArrayType(T.IntegerType()))])
    nodes = stored(single.mapInArrow(_describe(points), described), "described_vectors")

    shared = min(SHARED, len(points))
    entered = min(NEAREST, len(points)) - shared + 1
    entries = nodes.withColumn("point", F.explode(F.slice("points", 1, entered)))
    lists = ["label", "width", "point"]
    sizes = stored(entries.groupBy(*lists).agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).cast("int").alias("blocks")).where("blocks > 1"), "long_lists")
    blocked = entries.join(sizes, lists, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = blocked.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    columns = [*lists, "low", "high", "block", "node", "copies", "vector", "points"]
    found = met.select(*columns).groupBy(*lists, "low", "high").applyInArrow(_compare(cosine, shared), "node long, n_links long, other long")
    links = stored(found, "vector_links")

    edges = links.select(F.col("node").alias("u"), F.col("other").alias("v"))
    groups = clusters.least_members(edges, f"{store.work_root(vectors.sparkSession)}/llm/components").select(F.col("u").alias("node"), "v")
    per_node = nodes.select(*equal, "node", "copies").join(links.groupBy("node").agg(F.sum("n_links").alias("linked")), "node", "left").join(groups, "node", "left")
    per_node = per_node.where("copies > 1 or linked is not null").withColumns(
        {"n_links": F.coalesce("linked", F.lit(0)) + F.col("copies") - 1, "component_id": F.coalesce("v", "node")}
    )
    labelled = rows.select("id", F.when(usable, F.col("label")).alias("label"), *(c.alias(n) for n, c in keys.items()))
    answered = labelled.join(per_node.select(*equal, "n_links", "component_id"), equal, "left")
    return _report(answered.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")), id_col)


def _report(found: DataFrame, id_col: str) -> DataFrame:
    return found.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the near-duplicate group of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
