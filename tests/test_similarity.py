"""Exact cosine neighbours against dense NumPy brute force, with padding, salting and query subsets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratings_engine.operators import similarity


def brute_force(cells: list[tuple[str, int, float]], items: list[str], k: int) -> dict[str, list[tuple[str, float]]]:
    users = sorted({u for _, u, _ in cells})
    col = {u: j for j, u in enumerate(users)}
    row = {t: i for i, t in enumerate(items)}
    m = np.zeros((len(items), len(users)))
    for t, u, v in cells:
        m[row[t], col[u]] = v
    norms = np.linalg.norm(m, axis=1)
    out = {}
    for i, a in enumerate(items):
        ranked = []
        for j, b in enumerate(items):
            if i == j:
                continue
            if norms[i] == 0 or norms[j] == 0:
                d = 1.0
            else:
                d = max(0.0, 1.0 - float(m[i] @ m[j]) / (norms[i] * norms[j]))
            ranked.append((round(d, 6), b, d))
        ranked.sort()
        out[a] = [(b, d) for _, b, d in ranked[:k]]
    return out


def random_matrix(rng, n_items: int, n_users: int, density: float, zero_items: int = 0):
    items = [f"t{i:03d}" for i in range(n_items)]
    cells = []
    for i, t in enumerate(items):
        if i < zero_items:
            cells.append((t, 0, 0.0))  # an all-zero vector still belongs to the matrix
            continue
        for u in range(n_users):
            if rng.random() < density:
                cells.append((t, u, float(rng.integers(1, 11))))
    return items, cells


def spark_neighbours(spark, items, cells, k, queries=None, **limits):
    cells_df = spark.createDataFrame(cells, "title string, user_id bigint, value double")
    items_df = spark.createDataFrame([(t,) for t in items], "title string")
    q = None if queries is None else spark.createDataFrame([(t,) for t in queries], "title string")
    vectors = similarity.item_vectors(cells_df)
    result = similarity.nearest(items_df, vectors, k, queries=q, **limits)
    got: dict[str, list[tuple[int, str, float]]] = {}
    for r in result.collect():
        got.setdefault(r.title, []).append((r.rank, r.neighbour, r.distance))
    return {t: [(b, d) for _, b, d in sorted(v)] for t, v in got.items()}


def assert_same(got, want):
    assert set(got) == {t for t, v in want.items() if v}
    for t, rows in want.items():
        if not rows:
            continue
        assert [b for b, _ in got[t]] == [b for b, _ in rows], t
        assert np.allclose([d for _, d in got[t]], [d for _, d in rows], atol=1e-9), t


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_matches_dense_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    items, cells = random_matrix(rng, 14, 25, 0.12, zero_items=2)
    assert_same(spark_neighbours(spark, items, cells, 5), brute_force(cells, items, 5))


def test_salting_heavy_readers_changes_nothing(spark):
    rng = np.random.default_rng(7)
    items, cells = random_matrix(rng, 12, 6, 0.7)
    want = brute_force(cells, items, 4)
    assert_same(spark_neighbours(spark, items, cells, 4, max_items_per_task=2), want)
    assert_same(spark_neighbours(spark, items, cells, 4, max_items_per_task=1), want)


def test_queries_equal_filtering_the_full_table(spark):
    rng = np.random.default_rng(3)
    items, cells = random_matrix(rng, 15, 20, 0.15)
    want = brute_force(cells, items, 5)
    queries = ["t002", "t007", "t011"]
    got = spark_neighbours(spark, items, cells, 5, queries=queries)
    assert_same(got, {t: want[t] for t in queries})


def test_padding_when_nothing_is_shared(spark):
    # Three titles with disjoint readers: every neighbour is padding at distance 1.
    items = ["a", "b", "c"]
    cells = [("a", 1, 3.0), ("b", 2, 4.0), ("c", 3, 5.0)]
    got = spark_neighbours(spark, items, cells, 5)
    assert got == {"a": [("b", 1.0), ("c", 1.0)], "b": [("a", 1.0), ("c", 1.0)], "c": [("a", 1.0), ("b", 1.0)]}


def test_fewer_than_two_items_give_no_rows(spark):
    assert spark_neighbours(spark, ["only"], [("only", 1, 2.0)], 5) == {}


def test_distance_is_symmetric_and_scale_invariant(spark):
    rng = np.random.default_rng(11)
    items, cells = random_matrix(rng, 10, 15, 0.3)
    scaled = [(t, u, v * (3.0 if t == "t004" else 1.0)) for t, u, v in cells]
    df = spark.createDataFrame(cells, "title string, user_id bigint, value double")
    dist = {(r.title_a, r.title_b): r.distance for r in similarity.cosine_distances(similarity.item_vectors(df)).collect()}
    for (a, b), d in dist.items():
        assert d == pytest.approx(dist[(b, a)], abs=1e-12)
        assert 0.0 <= d <= 1.0
    df2 = spark.createDataFrame(scaled, "title string, user_id bigint, value double")
    dist2 = {(r.title_a, r.title_b): r.distance for r in similarity.cosine_distances(similarity.item_vectors(df2)).collect()}
    assert dist.keys() == dist2.keys()
    for key, d in dist.items():
        assert d == pytest.approx(dist2[key], abs=1e-9)


def test_plan_has_no_product_and_no_python(spark):
    rng = np.random.default_rng(5)
    items, cells = random_matrix(rng, 8, 10, 0.4)
    cells_df = spark.createDataFrame(cells, "title string, user_id bigint, value double")
    items_df = spark.createDataFrame([(t,) for t in items], "title string")
    plan = similarity.nearest(items_df, similarity.item_vectors(cells_df), 5)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan
    assert "WindowGroupLimit" in plan
    assert cells_df.where(F.col("value") > 0).count() > 0


def test_result_ignores_partitioning_and_row_order(spark):
    rng = np.random.default_rng(13)
    items, cells = random_matrix(rng, 16, 30, 0.2)
    base = spark_neighbours(spark, items, cells, 5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = list(reversed(cells))
        assert spark_neighbours(spark, items, shuffled, 5) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_salting_on_real_heavy_readers(spark, sf001):
    from ratings_engine.plans import jobs

    p = jobs.Popular(spark, sf001)
    vectors = similarity.item_vectors(p.matrix)
    plain = similarity.nearest(p.popular, vectors, 5)
    salted = similarity.nearest(p.popular, vectors, 5, max_items_per_task=3)
    def rows(df):
        return sorted((r.title, r["rank"], r.neighbour, round(r.distance, 9)) for r in df.collect())

    assert rows(salted) == rows(plain)
    assert similarity.salted_vectors(vectors, max_items_per_task=3).agg(F.max("_salts")).first()[0] > 1


@pytest.mark.parametrize("busy_items", [1, 4, 8])
def test_busy_readers_change_no_neighbour(spark, busy_items):
    rng = np.random.default_rng(17)
    items, cells = random_matrix(rng, 18, 30, 0.2, zero_items=1)
    cells += [(t, 100 + u, float(rng.integers(1, 11))) for t in items[1:] for u in range(2)]  # two readers of every title
    want = brute_force(cells, items, 4)
    assert_same(spark_neighbours(spark, items, cells, 4, busy_items=busy_items), want)
    queries = ["t000", "t003", "t009"]
    assert_same(spark_neighbours(spark, items, cells, 4, queries=queries, busy_items=busy_items), {t: want[t] for t in queries})


def test_a_reader_of_every_title_yields_no_product_of_titles(spark):
    # 40 groups of 6 alike titles with readers of their own, and one reader who rated all 240.
    cells = [(f"t{g:02d}{i}", g * 10 + u, 8.0 - (i + u) % 3) for g in range(40) for i in range(6) for u in range(8)]
    cells += [(t, 999, 5.0) for t in sorted({t for t, _, _ in cells})]
    units = similarity.item_vectors(spark.createDataFrame(cells, "title string, user_id bigint, value double"))
    units = units.selectExpr("cast(substr(title, 2) as int) AS item", "user_id AS feature", "value / norm AS value")
    busy = spark.createDataFrame([(999,)], "feature bigint")
    assert similarity.likely_dots(units, busy, 5).count() == 240 * 5


def test_readers_are_busy_only_with_more_pairs_than_the_matrix_has_cells(spark, monkeypatch):
    cells = [(f"t{g:02d}{i}", g * 10 + u, 8.0 - (i + u) % 3) for g in range(40) for i in range(6) for u in range(8)]
    titles = sorted({t for t, _, _ in cells})
    cells += [(t, 999, 5.0) for t in titles] + [(t, 998, 5.0) for t in titles[:30]]
    seen = []
    search = similarity.likely_dots
    monkeypatch.setattr(similarity, "BUSY_ITEMS", 10)
    monkeypatch.setattr(similarity, "likely_dots", lambda units, busy, *rest: seen.extend(r.feature for r in busy.collect()) or search(units, busy, *rest))
    assert_same(spark_neighbours(spark, titles, cells, 5), brute_force(cells, titles, 5))
    assert seen == [999]


def test_pairs_are_stored_as_sums_of_whole_ratings(spark, monkeypatch):
    # Whole numbers take a fraction of the room of products of scaled vectors.
    items, cells = random_matrix(np.random.default_rng(19), 18, 30, 0.3)
    cells = [(t, u, float(round(v))) for t, u, v in cells] + [(t, 999, 5.0) for t in items]
    stored = []
    write = similarity.store.write_snapshot

    def recorded(df, table_dir, *rest):
        if table_dir.endswith("/pairs"):
            stored.extend(r["dot"] for r in df.collect())
        return write(df, table_dir, *rest)

    monkeypatch.setattr(similarity.store, "write_snapshot", recorded)
    assert_same(spark_neighbours(spark, items, cells, 4, busy_items=17), brute_force(cells, items, 4))
    assert stored and all(dot == round(dot) for dot in stored)


@pytest.mark.parametrize("queries", [None, [0, 5, 6, 15, 30]])
def test_listed_items_give_the_dots_of_all_pairs(spark, queries):
    rng = np.random.default_rng(23)
    _, cells = random_matrix(rng, 40, 12, 0.4)
    units = spark.createDataFrame([(int(t[1:]), u, v, 1.0) for t, u, v in cells], "item int, feature bigint, value double, norm double")
    m = np.zeros((40, 12))
    for t, u, v in cells:
        m[int(t[1:]), u] = v
    asked = set(range(40) if queries is None else queries)
    want = {(a, b): m[a] @ m[b] for a in range(40) for b in range(a + 1, 40) if m[a] @ m[b] and asked & {a, b}}
    found = similarity.listed_dots(units, None if queries is None else spark.createDataFrame([(q,) for q in queries], "item int")).collect()
    assert len(found) == len(want)
    assert {(min(r.a, r.b), max(r.a, r.b)): r.dot for r in found} == pytest.approx(want)


def test_pairs_are_summed_where_they_are_made(spark, monkeypatch):
    # Pairs outnumber the cells many times over, so they must not be shuffled.
    items, cells = random_matrix(np.random.default_rng(29), 18, 30, 0.3)
    cells += [(t, 999, 5.0) for t in items]
    plans = []
    write = similarity.store.write_snapshot

    def recorded(df, table_dir, *rest):
        if table_dir.endswith("/pairs"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, table_dir, *rest)

    monkeypatch.setattr(similarity.store, "write_snapshot", recorded)
    assert_same(spark_neighbours(spark, items, cells, 4, busy_items=17), brute_force(cells, items, 4))
    assert len(plans) == 1 and "hashpartitioning(a#" not in plans[0]


def test_all_distances_come_without_a_shuffle_of_pairs(spark):
    items, cells = random_matrix(np.random.default_rng(31), 18, 30, 0.3)
    cells += [(t, 999, 5.0) for t in items]
    found = similarity.cosine_distances(similarity.item_vectors(spark.createDataFrame(cells, "title string, user_id bigint, value double")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(a#" not in plan and "hashpartitioning(b#" not in plan
    want = {(a, b): d for a, rows in brute_force(cells, items, 17).items() for b, d in rows}
    assert {(r.title_a, r.title_b): r.distance for r in found.collect()} == pytest.approx(want, abs=1e-9)
