"""Popularity boundaries: 250 ratings is popular, 249 is not; one popular title gives empty answers."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ratings_engine.plans import jobs

T0 = dt.datetime(2006, 3, 1)


@pytest.fixture(scope="module")
def boundary(spark):
    """Made-up data: title 'Exactly' has 250 explicit ratings, 'Almost' 249, both by distinct readers."""
    folder = tempfile.mkdtemp(prefix="boundary-", dir="/tmp")
    books = [("0000000001", "Exactly"), ("0000000002", "Almost")]
    spark.createDataFrame(
        [(i, t, "A", "2001", "P", None, None, "img") for i, t in books],
        "isbn string, title string, author string, year_of_publication string, publisher string, "
        "image_url_s string, image_url_m string, image_url_l string",
    ).write.parquet(f"{folder}/books.parquet")
    ratings = [(u, "0000000001", 5.0) for u in range(250)] + [(u, "0000000002", 6.0) for u in range(249)]
    ratings += [(999, "0000000001", 0.0), (998, "0000000002", float("nan"))]  # implicit and missing values do not count
    rows = [(u, i, r, T0 + dt.timedelta(minutes=n), T0 + dt.timedelta(minutes=n + 1)) for n, (u, i, r) in enumerate(ratings)]
    spark.createDataFrame(rows, "user_id bigint, isbn string, rating double, rated_at timestamp, ingested_at timestamp").write.parquet(
        f"{folder}/ratings.parquet"
    )
    spark.createDataFrame([(u, None, 30.0) for u in range(250)], "user_id bigint, location string, age double").write.parquet(
        f"{folder}/users.parquet"
    )
    reqs = [(1, "Exactly", None, T0), (2, "Almost", None, T0), (3, None, None, T0)]
    spark.createDataFrame(reqs, "request_id bigint, title string, user_id bigint, requested_at timestamp").write.parquet(
        f"{folder}/lookup_requests.parquet"
    )
    return folder


def test_threshold_is_inclusive(spark, boundary):
    assert [r.title for r in jobs.popular_ratings(spark, boundary).select("title").distinct().collect()] == ["Exactly"]
    shape = jobs.matrix_shape(spark, boundary).first()
    assert (shape.n_titles, shape.n_users, shape.n_cells) == (1, 250, 250)
    assert jobs.popularity_threshold_sweep(spark, boundary).where("min_ratings = 250").first().n_titles == 1


def test_one_popular_title_gives_empty_answers(spark, boundary):
    assert jobs.title_neighbour_table(spark, boundary).count() == 0
    assert jobs.answer_lookup_requests(spark, boundary).count() == 0
    records = {r.request_id: r for r in jobs.recommendation_records(spark, boundary).collect()}
    assert set(records) == {1, 2, 3}
    assert all(r.recommendations == [] for r in records.values())
    assert records[1].is_fallback is False and records[2].is_fallback is True and records[3].is_fallback is True
    assert all(r.message is None for r in records.values())


def test_unknown_title_stats(spark, boundary):
    row = jobs.single_title_stats(spark, boundary, title="Nowhere").first()
    assert (row.n_ratings, row.avg_rating) == (0, None)
