"""Near-duplicate vectors and vector clusters against brute force, on invented vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratings_engine.llm import near_vectors, vector_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, node string, points string"


def rows_of(vectors: np.ndarray, labels, start: int = 0) -> list[tuple]:
    return [(start + i, [float(x) for x in v], int(l), "mine", None) for i, (v, l) in enumerate(zip(vectors.astype(np.float32), labels))]


def families(seed: int = 1) -> list[tuple]:
    """Groups of similar vectors among unrelated ones, exact copies, and vectors that can't be compared."""
    draw = np.random.default_rng(seed)
    alone = draw.normal(size=(400, 16))
    near = np.repeat(draw.normal(size=(20, 16)), 15, axis=0) + draw.normal(size=(300, 16)) * 0.2
    copies = np.repeat(draw.normal(size=(1, 16)), 150, axis=0)
    rows = rows_of(np.concatenate([alone, near, copies]), draw.integers(0, 2, 850))
    vector = rows[400][1]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + vector[1:], [None] + vector[1:], vector[:8], vector]
    rows += [(1000 + i, v, rows[400][2], None, None) for i, v in enumerate(odd)]
    return rows + [(2000, vector, None, None, None), (None, vector, rows[400][2], None, None), rows[400]]


def known(i: int | None) -> int:
    return -1 if i is None else i


def linked(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Links and least reachable id of every row, from all pairs."""
    ok = [r[0] is not None and r[2] is not None and bool(r[1]) and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    units = [np.array(r[1]) / np.linalg.norm(r[1]) if o else None for r, o in zip(rows, ok)]
    near = [
        [j for j in range(len(rows)) if i != j and ok[i] and ok[j] and rows[i][2] == rows[j][2] and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.93]
        for i in range(len(rows))
    ]
    least = {}
    for i in sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0])):
        front = [] if i in least else [i]
        while front:
            j = front.pop()
            if j not in least:
                least[j] = rows[i][0]
                front += near[j]
    return sorted((known(r[0]), len(near[i]), known(least[i]), least[i] == r[0]) for i, r in enumerate(rows))


@pytest.mark.parametrize("block", [2048, 40])
def test_links_and_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rows = families()
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((known(r.vec_id), r.n_links, known(r.component_id), r.kept) for r in found) == linked(rows)


def test_recall_with_a_third_of_all_vectors_alike(spark):
    draw = np.random.default_rng(3)
    vectors = np.concatenate([draw.normal(size=(1, 64)) + draw.normal(size=(900, 64)) * 0.18, draw.normal(size=(2000, 64))])
    rows = rows_of(vectors, [0] * len(vectors))
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    got = {r.vec_id: r.n_links for r in found.collect()}
    want = {i: n for i, n, *_ in linked(rows)}
    assert all(got[i] <= want[i] for i in want)
    assert sum(got.values()) >= 0.999 * sum(want.values()) > 0


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame(rows_of(np.ones((3, 4)), [1, 1, 2]), SCHEMA)
    found = near_vectors.near_duplicate_vectors(frame).orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    assert near_vectors.near_duplicate_vectors(frame.limit(0)).collect() == []
    unusable = near_vectors.near_duplicate_vectors(frame.withColumn("label", F.lit(None).cast("int")))
    assert {tuple(r) for r in unusable.collect()} == {(0, 0, 0, True), (1, 0, 1, True), (2, 0, 2, True)}


def clustered(rows: list[tuple], k: int, rounds: int, width: int) -> list[tuple]:
    """Plain k-means over Python integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v and len(v) == width and all(x is not None and math.isfinite(x) and abs(x) < 2**19 for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [list(v) for _, v in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for j in range(len(centroids)):
            members = [v for (_, v), o in zip(kept, own) if o == j]
            if members:
                centroids[j] = [sum(c) // len(members) for c in zip(*members)]
    last = [(i, *nearest(v)) for i, v in kept]
    inertia = {j: sum(d for _, d, o in last if o == j) for j in range(len(centroids))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, j, d, inertia[j], sum(inertia.values()), digest[j]) for i, d, j in last)


def test_clusters_equal_plain_k_means(spark):
    rows = [r for r in families(5) if r[0] is not None]
    rows += [(3000, [1e6] * 16, 1, None, None), (3001, [400_000.0] * 16, 1, None, None)]
    found = vector_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=12, rounds=5, width=16)
    assert sorted(tuple(r) for r in found.collect()) == clustered(rows, 12, 5, 16)


def test_certain_vectors_are_not_compared_again(spark):
    draw = np.random.default_rng(7)
    vectors = np.repeat(draw.normal(size=(4, 8)) * 3, 100, axis=0) + draw.normal(size=(400, 8)) * 0.1
    frame = spark.createDataFrame(rows_of(vectors, [0] * 400), SCHEMA)
    state, history = vector_clusters.assignments(vector_clusters.integer_vectors(frame, "vec_id", "embedding", 8), 6, 5, 2)
    assert len(history) == 6
    assert state.where("seen < 5").count() > 0


def test_bounds_use_the_total_displacement():
    there_and_back = np.array([[[0, 0], [9, 9]], [[3, 4], [9, 9]], [[0, 1], [9, 9]]])
    moved, others = vector_clusters.loosening(there_and_back)
    assert moved[0].tolist() == [1, 0] and others[0].tolist() == [0, 1]


def test_clusters_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame(rows_of(np.ones((3, 64)), [1, 1, 2]), SCHEMA)
    assert {r.cluster for r in vector_clusters.cluster_vectors(frame).collect()} == {0}
    assert vector_clusters.cluster_vectors(frame.limit(0)).collect() == []
