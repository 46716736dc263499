"""Title factors learned with alternating least squares, and neighbours in factor space.

Factors come from MLlib's distributed ALS on the explicit rating matrix.
Titles are near by the cosine distance of their factor vectors.  The search is exact,
but does not compare all titles: they are grouped around reference points, and a title
first looks for neighbours in its own group.  By the triangle inequality, a group can hold
a nearer one only if its reference point is no farther away than the neighbours found so
far and the group's radius together; only such groups are searched as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.operators import similarity
from ratings_engine.operators.recommend import ordered_positions

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.1
SEED = 42
#: Titles that a task holds at once; larger groups are split.
BLOCK = 4_000
#: Most reference points.  They are titles drawn by a hash.
POINTS = 1_024
#: Allowance for rounding when angles are compared.
MARGIN = 1e-5
NEIGHBOUR_SCHEMA = "title STRING, rank BIGINT, neighbour STRING, distance DOUBLE"


def _ids(values: DataFrame, column: str, alias: str) -> DataFrame:
    return ordered_positions(values.select(column), column).select(column, F.col("position").cast("int").alias(alias))


def fit_factors(
    matrix: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM, seed: int = SEED
):
    """Fit ALS on ``(title, user_id, value)`` cells; returns (model, title ids, user ids).

    Titles and readers are numbered by range partitions, since ALS needs
    integer ids and reader ids need not fit in 32 bits.
    """
    titles = _ids(matrix, "title", "item")
    readers = _ids(matrix, "user_id", "user")
    data = matrix.join(titles, "title").join(readers, "user_id").select("item", "user", F.col("value").alias("rating"))
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        seed=seed,
        coldStartStrategy="drop",
        checkpointInterval=5,
    )
    return als.fit(data), titles, readers


def title_factors(model, titles: DataFrame) -> DataFrame:
    """``(title, factors)`` with factors as an array of floats."""
    return model.itemFactors.join(titles, model.itemFactors["id"] == titles["item"]).select(
        "title", F.col("features").alias("factors")
    )


def _unit(factors: pd.Series) -> np.ndarray:
    values = np.array(factors.tolist(), dtype=float)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _angles(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ points.T, -1, 1))


def _chunks(batches: Iterator[pd.DataFrame], size: int = 512) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.iloc[start : start + size]


def _search(rows: DataFrame, k: int) -> DataFrame:
    """``(a, b, distance)``: for each row that asks, the nearest titles of its block.

    ``rows`` has ``block``, ``asks``, ``title`` and ``factors``; rows that don't ask are the block's titles.
    """

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = held = None
        for batch in _chunks(batches):
            for (block, asks), part in batch.groupby(["block", "asks"]):
                if not asks:
                    held = pd.concat([held, part]) if block == number else part
                    number = block
                    continue
                distance = np.abs(np.round(1 - _unit(part["factors"]) @ _unit(held["factors"]).T, 12))
                # Titles are in ascending order, so a stable sort breaks ties by title.
                order = np.argsort(distance, axis=1, kind="stable")[:, : k + 1]
                found = {"a": np.repeat(part["title"].to_numpy(), order.shape[1]), "b": held["title"].to_numpy()[order].ravel()}
                yield pd.DataFrame(found | {"distance": np.take_along_axis(distance, order, axis=1).ravel()})

    ordered = rows.repartition("block").sortWithinPartitions("block", "asks", "title")
    found = ordered.mapInPandas(nearest, "a string, b string, distance double").where("a != b")
    return similarity.top_k(found, k).select("a", "b", "distance")


def _grouped(vectors: DataFrame, points: np.ndarray) -> tuple[DataFrame, pd.DataFrame]:
    """The titles with their ``block``, and for each block its reference ``point`` and ``radius``."""

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _chunks(batches):
            angles = _angles(_unit(batch["factors"]), points)
            yield batch.assign(point=angles.argmin(axis=1), angle=angles.min(axis=1))

    located = vectors.mapInPandas(locate, "title string, factors array<float>, point int, angle double")
    groups = located.groupBy("point").agg(F.max("angle").alias("radius"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")).toPandas()
    groups["first"] = groups["parts"].cumsum() - groups["parts"]
    # One row for each reference point.
    known = F.broadcast(vectors.sparkSession.createDataFrame(groups[["point", "parts", "first"]]))
    block = F.col("first") + F.pmod(F.xxhash64("title"), "parts")
    blocks = groups.loc[groups.index.repeat(groups["parts"]), ["point", "radius"]]
    return located.join(known, "point").select(block.alias("block"), "title", "factors"), blocks


def factor_neighbours(factors: DataFrame, k: int = similarity.DEFAULT_K) -> DataFrame:
    """The ``k`` titles nearest in factor space: ``(title, rank, neighbour, distance)``.

    Equally near titles are ranked by title.  A title whose factors are all 0 has no
    direction, so it has no neighbours and is none.
    """
    vectors = factors.where(F.exists("factors", lambda x: x != 0)).select("title", "factors")
    n_points = min(POINTS, -(-8 * vectors.count() // BLOCK))
    drawn = vectors.orderBy(F.xxhash64("title"), "title").limit(n_points).select("factors").toPandas()
    if drawn.empty:
        return factors.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA)
    points = _unit(drawn["factors"])
    titles, blocks = _grouped(vectors, points)
    centres, radius = points[blocks["point"]], blocks["radius"].to_numpy()

    def other_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _chunks(batches):
            reach = np.arccos(1 - batch["farthest"].to_numpy()) + MARGIN
            open_ = _angles(_unit(batch["factors"]), centres) - radius <= reach[:, None]
            open_[np.arange(len(batch)), batch["block"]] = False
            row, block = np.nonzero(open_)
            yield batch.iloc[row][["title", "factors"]].assign(block=block)

    members = titles.withColumn("asks", F.lit(False))
    near = _search(members.unionByName(titles.withColumn("asks", F.lit(True))), k)
    farthest = near.groupBy(F.col("a").alias("title")).agg(F.max("distance").alias("farthest"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).drop("n")
    bounded = titles.join(farthest, "title", "left").fillna(2.0, "farthest")
    asking = bounded.mapInPandas(other_blocks, "title string, factors array<float>, block long").withColumn("asks", F.lit(True))
    found = near.unionByName(_search(members.unionByName(asking), k))
    return similarity.top_k(found, k).select(
        F.col("a").alias("title"), F.col("rank").cast("bigint").alias("rank"), F.col("b").alias("neighbour"), "distance"
    )
