"""K-means clusters of vectors in exact integer arithmetic, with norm-of-sum bounds.

Each vector remembers the round in which it was last compared with all centroids,
how far its own centroid was then, and how far the second nearest.  The centroids of
all rounds are kept, so in a later round these two distances are loosened by how far a
centroid has moved *in total* since then (Newling and Fleuret, 2016).  That is never
more than the sum of its steps, and less when it wanders back.  A vector whose own
centroid is still certain to be nearest is skipped; all others are compared anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.llm.stored import stored

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
WIDTH = 64
SEED = 2
#: Components stay below this, so that squared distances fit a long.
LARGEST = 2**27
STATE = "id long, x array<long>, cluster int, near double, far double, seen int"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``x`` to every centroid."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    # Below 2**53 floating-point numbers hold integers exactly, and their products are much faster.
    number = np.float64 if 4 * x.shape[1] * float(largest) ** 2 < 2**53 else np.int64
    x, centroids = x.astype(number), centroids.astype(number)
    squares = (x * x).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1)
    return (squares - 2 * (x @ centroids.T)).astype(np.int64)


def loosening(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By round and centroid: how far it has moved since, and the furthest that any other one has."""
    moved = np.sqrt((((history - history[-1]).astype(np.float64)) ** 2).sum(axis=2))
    others = np.repeat(moved[:, None, :], moved.shape[1], axis=1)
    others[:, np.arange(moved.shape[1]), np.arange(moved.shape[1])] = 0
    return moved, others.max(axis=2)


def _assign(history: np.ndarray):
    """Find each vector's nearest centroid among ``history[-1]``; earlier rounds give the bounds."""
    now = len(history) - 1
    moved, others = loosening(history)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            cluster, near, far, seen = (batch.column(c).to_numpy().copy() for c in ("cluster", "near", "far", "seen"))
            # A little slack covers the rounding of square roots.
            sure = (near + moved[seen, cluster]) * (1 + 1e-9) + 1e-6 < far - others[seen, cluster]
            again = np.flatnonzero(~sure)
            if len(again):
                squared = squared_distances(x[again], history[-1])
                cluster[again] = squared.argmin(axis=1)
                ordered = np.sqrt(np.sort(squared, axis=1)[:, :2].astype(np.float64))
                near[again] = ordered[:, 0]
                far[again] = ordered[:, 1] if ordered.shape[1] > 1 else np.inf
                seen[again] = now
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("x"), *map(pa.array, (cluster, near, far, seen))], names=batch.schema.names)

    return assign


def _moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each cluster's vectors; a centroid without vectors stays."""
    sums = [F.sum(F.col("x")[i]) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    # One row for each cluster.
    for cluster, count, *total in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [t // count for t in total]
    return moved


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, width: int) -> DataFrame:
    """``(id, x)``: components times 256, rounded down, of the vectors that can be clustered."""
    v = F.col(vector_col)
    fits = (F.size(v) == width) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST / SCALE))
    scaled = F.transform(v, lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    return vectors.where(F.coalesce(fits, F.lit(False))).select(F.col(id_col).cast("long").alias("id"), scaled.alias("x"))


def assignments(points: DataFrame, k: int, rounds: int, seed: int) -> tuple[DataFrame, np.ndarray] | None:
    """The stored state of every vector after the last round, and the centroids of all rounds."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.where("id is not null").orderBy(order, "x").limit(k).select("x").collect()
    if not first:
        return None
    history = np.array([[r.x for r in first]], np.int64)
    # Without an earlier comparison there is no room between the two distances, so nothing is skipped.
    start = {"cluster": F.lit(0), "near": F.lit(0.0), "far": F.lit(0.0), "seen": F.lit(0)}
    state = points.withColumns(start)
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assign(history), STATE), "clustered_vectors")
        history = np.concatenate([history, _moved_centroids(state, history[-1])[None]])
    return stored(state.mapInArrow(_assign(history), STATE), "clustered_vectors"), history


def _squared_to(centroids: np.ndarray):
    def squared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = centroids[batch.column("cluster").to_numpy()]
            away = batch.column("x").flatten().to_numpy().reshape(own.shape) - own
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), pa.array((away * away).sum(axis=1))], names=["id", "cluster", "distance"])

    return squared


def cluster_vectors(
    vectors: DataFrame,
    k: int = CLUSTERS,
    rounds: int = ROUNDS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    width: int = WIDTH,
    seed: int = SEED,
) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every vector that can be clustered.

    Vectors take part when they have ``width`` components, none null, non-finite or of
    2**19 and more; the others get no row.  Components count as ``floor(256 * x)``, and
    ``distance`` is squared.  The first centroids are the ``k`` vectors whose seeded id has the
    least hash.  Each round assigns all vectors, a tie to the lower cluster, and moves
    each centroid to the floored mean of its vectors.  Rows without an id are clustered
    but never start a cluster; if no row has an id, the result is empty.  Rows that repeat an
    id count each time.
    """
    spark = vectors.sparkSession
    done = assignments(integer_vectors(vectors, id_col, vector_col, width), k, rounds, seed)
    columns = [F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    if done is None:
        empty = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], empty).select(*columns)
    state, history = done
    found = stored(state.select("id", "x", "cluster").mapInArrow(_squared_to(history[-1]), "id long, cluster int, distance long"), "vector_distances")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    rows = [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # At most k rows.
    return found.join(F.broadcast(totals), "cluster").select(*columns)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
