"""ALS title factors: held-out accuracy on a known low-rank matrix, and neighbours within its groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratings_engine.operators import factors


def synthetic_cells(seed: int = 0):
    """Made-up ratings from two groups of titles, each liked by its own kind of reader."""
    rng = np.random.default_rng(seed)
    n_titles, n_users = 24, 160
    title_load = np.zeros((n_titles, 2))
    title_load[: n_titles // 2, 0] = 1.0
    title_load[n_titles // 2 :, 1] = 1.0
    user_taste = rng.uniform(0.0, 1.0, size=(n_users, 2))
    cells = []
    for t in range(n_titles):
        for u in range(n_users):
            if rng.random() < 0.5:
                value = 1.0 + 8.0 * float(title_load[t] @ user_taste[u]) + rng.normal(0.0, 0.3)
                cells.append((f"t{t:02d}", u, float(min(10.0, max(1.0, value)))))
    return cells, n_titles


def test_held_out_error_beats_the_mean(spark):
    cells, _ = synthetic_cells()
    df = spark.createDataFrame(cells, "title string, user_id bigint, value double")
    train = df.where(F.pmod(F.xxhash64("title", "user_id"), F.lit(5)) != 0)
    test = df.where(F.pmod(F.xxhash64("title", "user_id"), F.lit(5)) == 0)
    model, titles, readers = factors.fit_factors(train, rank=2, max_iter=15, reg_param=0.05)
    scored = model.transform(test.join(titles, "title").join(readers, "user_id").select("item", "user", "value"))
    rmse = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("value")) ** 2))).first()[0]
    mean = train.agg(F.avg("value")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("value") - F.lit(mean)) ** 2))).first()[0]
    assert rmse < 0.6 * baseline


def test_factor_neighbours_stay_in_their_group(spark):
    cells, n_titles = synthetic_cells(1)
    df = spark.createDataFrame(cells, "title string, user_id bigint, value double")
    model, titles, _ = factors.fit_factors(df, rank=2, max_iter=15, reg_param=0.05)
    table = factors.factor_neighbours(factors.title_factors(model, titles), k=3).collect()
    assert all(r.title != r.neighbour for r in table)
    half = n_titles // 2

    def group(t: str) -> bool:
        return int(t[1:]) < half

    first = [r for r in table if r["rank"] == 1]
    assert len(first) == n_titles
    assert sum(group(r.title) == group(r.neighbour) for r in first) >= 0.9 * n_titles


def test_factor_neighbours_search_every_title_in_any_block_size(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = {f"t{i:03d}": rng.normal(size=5) for i in range(70)}
    frame = spark.createDataFrame([(t, v.tolist()) for t, v in vectors.items()], "title string, factors array<float>")
    monkeypatch.setattr(factors, "BLOCK", 16)
    found = {(r.title, r["rank"]): r.neighbour for r in factors.factor_neighbours(frame, k=4).collect()}
    unit = {t: v / np.linalg.norm(v) for t, v in vectors.items()}
    for title in vectors:
        nearest = sorted((t for t in vectors if t != title), key=lambda t: -unit[t] @ unit[title])[:4]
        assert [found[title, rank] for rank in (1, 2, 3, 4)] == nearest


def test_groups_of_equal_titles_are_split_and_ranked_by_title(spark, monkeypatch):
    # Most titles have the same factors, some the opposite ones, one has none.
    rows = [(f"t{i:03d}", [1.0, 2.0] if i % 4 else [-1.0, -2.0]) for i in range(120)] + [("zero", [0.0, 0.0])]
    frame = spark.createDataFrame(rows, "title string, factors array<float>")
    monkeypatch.setattr(factors, "BLOCK", 16)
    found = {(r.title, r["rank"]): (r.neighbour, r.distance) for r in factors.factor_neighbours(frame, k=3).collect()}
    assert len(found) == 3 * 120
    for title, own in rows[:-1]:
        alike = sorted(t for t, other in rows if other == own and t != title)[:3]
        assert [found[title, rank] for rank in (1, 2, 3)] == [(t, 0.0) for t in alike]
    assert factors.factor_neighbours(frame.limit(0)).count() == 0
    assert factors.factor_neighbours(frame.where("title = 't001'")).count() == 0
