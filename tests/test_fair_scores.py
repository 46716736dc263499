"""Adjusted title scores against the exact solution of the normal equations.  Small ratings are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ratings_engine.operators import fair_scores
from ratings_engine.plans import jobs
from tests.compare import duck

VALUES = """
SELECT title, user_id, avg(rating) FROM ratings JOIN (SELECT DISTINCT isbn, title FROM books WHERE title IS NOT NULL) USING (isbn)
WHERE rating IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) GROUP BY ALL
"""


def exact(values: list[tuple], shrink: float) -> dict[str, tuple]:
    titles, readers = (sorted({row[i] for row in values}) for i in (0, 1))
    t, u = ({name: i for i, name in enumerate(names)} for names in (titles, readers))
    at, by, v = (np.array(x) for x in zip(*[(t[a], u[b], float(c)) for a, b, c in values]))
    mean, n_t, n_u = v.mean(), np.bincount(at), np.bincount(by)
    # Readers' offsets are eliminated, which leaves one equation for each title.
    given = np.zeros((len(t), len(u)))
    given[at, by] = 1
    left = np.diag(n_t + shrink) - (given / (n_u + shrink)) @ given.T
    right = np.bincount(at, v - mean) - given @ (np.bincount(by, v - mean) / (n_u + shrink))
    scores = mean + np.linalg.solve(left, right)
    return {name: (scores[i], n_t[i], v[at == i].mean()) for name, i in t.items()}


def same(found, want) -> bool:
    rows = {r.title: (r.score, r.n_readers, r.avg_rating) for r in found.collect()}
    return rows.keys() == want.keys() and all(np.allclose(rows[k], want[k], rtol=5e-5, atol=0) for k in want)


def test_job_equals_exact_solution(spark, odd):
    want = exact(duck(odd).execute(VALUES).fetchall(), 10)
    assert same(jobs.adjusted_title_scores(spark, odd), want)


@pytest.mark.parametrize("shrink", [0.5, 10, 1000])
def test_other_weights(spark, tmp_path, shrink):
    draw = np.random.default_rng(5)
    values = {(f"t{int(a)}", int(b)): float(draw.integers(1, 11)) for a, b in zip(draw.zipf(1.5, 900) % 40, draw.integers(0, 60, 900))}
    rows = [(a, b, v) for (a, b), v in values.items()] + [("alone", 999, 10.0)]
    frame = spark.createDataFrame(rows, "title string, user_id long, value double")
    assert same(fair_scores.adjusted_title_scores(frame, str(tmp_path / "work"), shrink), exact(rows, shrink))


def test_no_ratings_and_no_weight(spark, tmp_path):
    none = spark.createDataFrame([], "title string, user_id long, value double")
    assert fair_scores.adjusted_title_scores(none, str(tmp_path / "work")).count() == 0
    with pytest.raises(ValueError):
        fair_scores.adjusted_title_scores(none, str(tmp_path / "work"), shrink=0)
