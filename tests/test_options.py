"""Options of the cohort, count and matrix operators.  All rows are made up for the test."""

from __future__ import annotations

from ratings_engine.operators import cohorts, matrix


def test_readers_of_unknown_age_get_their_own_label(spark):
    users = spark.createDataFrame([(1, 15.0), (2, None), (3, float("nan")), (4, 70.0)], "user_id long, age double")
    plain = {r.user_id: r.cohort for r in cohorts.age_cohorts(users).collect()}
    named = {r.user_id: r.cohort for r in cohorts.age_cohorts(users, "unknown").collect()}
    assert plain == {1: "10-20", 2: "51+", 3: "51+", 4: "51+"}
    assert named == {1: "10-20", 2: "unknown", 3: "unknown", 4: "51+"}


def test_rows_of_uncounted_titles_can_be_kept(spark):
    rows = spark.createDataFrame([(1, "a", "A", 5.0), (1, "b", "B", 6.0)], "user_id long, isbn string, title string, rating double")
    counts = spark.createDataFrame([("A", 7)], "title string, n_ratings long")
    assert [tuple(r) for r in matrix.attach_rating_counts(rows, counts).collect()] == [(1, "a", "A", 5.0, 7)]
    kept = matrix.attach_rating_counts(rows, counts, how="left").collect()
    assert {(r.title, r.n_ratings) for r in kept} == {("A", 7), ("B", None)}


def test_wide_matrix_of_chosen_readers(spark):
    cells = spark.createDataFrame([("A", 1, 5.0), ("A", 2, 3.0), ("B", 2, 4.0), ("B", 9, 1.0)], "title string, user_id long, value double")
    wide = matrix.wide_matrix(cells, [2, 1]).orderBy("title")
    assert wide.columns == ["title", "2", "1"]
    assert [tuple(r) for r in wide.collect()] == [("A", 3.0, 5.0), ("B", 4.0, 0.0)]
    assert matrix.wide_matrix(cells, []).count() == 2
