"""Counts of ratings that point to unknown editions or readers."""

from __future__ import annotations

from ratings_engine.operators import quality


def test_ratings_are_reduced_before_they_meet_known_keys(spark):
    rows = [(1, "a", 5.0), (1, "a", 5.0), (1, "x", 0.0), (9, "x", 8.0), (9, "y", None), (8, "a", float("nan"))]
    ratings = spark.createDataFrame(rows, "user_id bigint, isbn string, rating double")
    books = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "isbn string")
    found = quality.orphan_ratings(ratings, books, spark.createDataFrame([(1,), (2,)], "user_id bigint"))
    assert sorted(map(tuple, found.collect())) == [("unknown_book", 3, 1, 2), ("unknown_user", 3, 1, 2)]
    # The optimizer would move a join below the grouping, to all ratings of a hot edition.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
