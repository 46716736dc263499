"""Approximate estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratings_engine.plans import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def exact_counts(spark, folder):
    return {r.title: r.n_ratings for r in jobs.rating_counts(spark, folder).collect()}


def test_distinct_raters_within_five_percent(spark, folder):
    rows = jobs.titled_explicit_ratings(spark, folder).groupBy("title").agg(F.count_distinct("user_id").alias("n"))
    exact = {r.title: r.n for r in rows.collect()}
    approx = {r.title: r.approx_raters for r in jobs.approx_distinct_raters(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for title, n in exact.items():
        assert abs(approx[title] - n) <= 0.05 * n, title


def test_most_rated_estimates_and_coverage(spark, folder):
    exact = exact_counts(spark, folder)
    total = sum(exact.values())
    rows = jobs.approx_most_rated_titles(spark, folder).collect()
    assert [r["rank"] for r in rows] == list(range(1, min(10, len(exact)) + 1))
    for r in rows:
        assert abs(r.est_ratings - exact[r.title]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    must = {t for t, n in exact.items() if n > tenth + 0.002 * total}
    assert must <= {r.title for r in rows}


def test_approximate_quartiles_are_close_order_statistics(spark, folder):
    values = sorted(exact_counts(spark, folder).values())
    n = len(values)
    row = jobs.approx_rating_quartiles(spark, folder).first()
    exact = jobs.rating_count_summary(spark, folder).first()
    for field in ("n_titles", "min", "max"):
        assert row[field] == exact[field]
    assert row.mean == pytest.approx(exact.mean)
    assert row.stddev == pytest.approx(exact.stddev)
    for p, field in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        positions = [i for i, v in enumerate(values) if v == row[field]]
        assert positions, field
        assert min(abs(i - p * (n - 1)) for i in positions) <= 0.01 * n, field
