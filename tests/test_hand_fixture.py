"""A hand-made catalogue small enough to check every number by hand.

All rows are made up for the test.  The fixture has two editions of one
title, a title parallel to another, one whose readers share nothing with the
rest, one under the threshold, a NULL title, an unrated title, an unknown
reader and an unknown edition.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ratings_engine.plans import jobs

T0 = dt.datetime(2005, 1, 1)

BOOKS = [
    ("0000000001", "Alder", None, "1990", "North", "s1", "m1", "img/1"),
    ("0000000002", "Alder", "Ames", "2000", "South", "s2", "m2", "img/2"),
    ("000000003X", "Birch", "Bell", "1995", "North", "s3", "m3", "img/3"),
    ("0000000004", "Cedar", "Cole", "0", "East", "s4", "m4", "img/4"),
    ("0000000005", "Dogwood", "Dunn", "2001", "West", "s5", "m5", "img/5"),
    ("0000000006", "Elm", "Eads", "2002", "West", "s6", "m6", "img/6"),
    ("0000000007", None, "Fox", "2003", "West", "s7", "m7", "img/7"),
    ("0000000008", "Fir", "Gray", "DK", "East", "s8", "m8", "img/8"),
]
USERS = [(1, "a, b, c", 10.0), (2, "a, b, c", 20.0), (3, None, 26.0), (4, "n/a", None), (5, "", 5.0), (6, "x", 101.0), (7, "y", 100.0)]
RATINGS = [
    (1, "0000000001", 2.0), (1, "0000000002", 4.0), (2, "0000000001", 4.0), (3, "0000000001", 0.0),
    (1, "000000003X", 6.0), (2, "000000003X", 8.0),
    (2, "0000000004", 3.0), (3, "0000000004", 4.0),
    (4, "0000000005", 10.0), (5, "0000000005", 10.0), (3, "0000000005", None),
    (6, "0000000006", 10.0), (9, "0000000006", 0.0),
    (7, "0000000007", 9.0),
    (1, "9999999999", 7.0),
]
REQUESTS = [(1, "Alder"), (2, "Elm"), (3, "alder"), (4, None), (5, "Birch")]


@pytest.fixture(scope="module")
def hand(spark):
    folder = tempfile.mkdtemp(prefix="hand-", dir="/tmp")
    spark.createDataFrame(
        BOOKS,
        "isbn string, title string, author string, year_of_publication string, publisher string, "
        "image_url_s string, image_url_m string, image_url_l string",
    ).write.parquet(f"{folder}/books.parquet")
    spark.createDataFrame(USERS, "user_id bigint, location string, age double").write.parquet(f"{folder}/users.parquet")
    rows = [(u, i, r, T0 + dt.timedelta(hours=n), T0 + dt.timedelta(hours=n, minutes=5)) for n, (u, i, r) in enumerate(RATINGS)]
    spark.createDataFrame(rows, "user_id bigint, isbn string, rating double, rated_at timestamp, ingested_at timestamp").write.parquet(
        f"{folder}/ratings.parquet"
    )
    reqs = [(rid, t, None, T0 + dt.timedelta(days=rid)) for rid, t in REQUESTS]
    spark.createDataFrame(reqs, "request_id bigint, title string, user_id bigint, requested_at timestamp").write.parquet(
        f"{folder}/lookup_requests.parquet"
    )
    return folder


def test_row_counts_of_filters_and_joins(spark, hand):
    assert jobs.valid_ages(spark, hand).count() == 4
    assert jobs.explicit_ratings(spark, hand).count() == 12
    assert jobs.join_books(spark, hand).count() == 14
    assert jobs.join_users_books(spark, hand).count() == 13


def test_age_distribution(spark, hand):
    got = {(r.age_band, r.n_users) for r in jobs.reader_age_distribution(spark, hand).collect()}
    assert got == {("6-10", 1), ("16-20", 1), ("26-30", 1), ("96-100", 1)}


def test_leaderboards(spark, hand):
    most = [r.title for r in jobs.most_rated_titles(spark, hand).collect()]
    assert most == ["Alder", "Dogwood", "Birch", "Cedar", "Elm", None]
    best = [(r.title, r.avg_rating, r.n_ratings) for r in jobs.best_rated_titles(spark, hand).collect()]
    assert best == [("Dogwood", 10.0, 2), ("Elm", 10.0, 1), (None, 9.0, 1), ("Birch", 7.0, 2), ("Cedar", 3.5, 2), ("Alder", 2.5, 4)]
    top = [(r.title, r.avg_rating) for r in jobs.top_average_titles(spark, hand).collect()]
    assert top == [("Dogwood", 10.0), (None, 9.0), ("Birch", 7.0), ("Elm", 5.0), ("Cedar", 3.5), ("Alder", 2.5)]


def test_cohort_leaders(spark, hand):
    got = {r.cohort: (r.title, r.n_ratings) for r in jobs.top_title_per_age_cohort(spark, hand).collect()}
    assert got["10-20"] == ("Alder", 3)
    assert got["21-30"] == ("Alder", 1)
    assert got["51+"] == ("Dogwood", 2)


def test_counts_and_summary(spark, hand):
    counts = {r.title: r.n_ratings for r in jobs.rating_counts(spark, hand).collect()}
    assert counts == {"Alder": 3, "Birch": 2, "Cedar": 2, "Dogwood": 2, "Elm": 1}
    s = jobs.rating_count_summary(spark, hand).first()
    assert (s.n_titles, s.mean, s.min, s.q1, s.median, s.q3, s.max) == (5, 2.0, 1.0, 2.0, 2.0, 2.0, 3.0)
    assert s.stddev == pytest.approx(0.707107, abs=1e-6)


def test_matrix_and_neighbours(spark, hand):
    cells = {(r.title, r.user_id): r.value for r in jobs.rating_matrix(spark, hand, min_ratings=2).collect()}
    assert cells == {
        ("Alder", 1): 3.0, ("Alder", 2): 4.0, ("Birch", 1): 6.0, ("Birch", 2): 8.0,
        ("Cedar", 2): 3.0, ("Cedar", 3): 4.0, ("Dogwood", 4): 10.0, ("Dogwood", 5): 10.0,
    }
    shape = jobs.matrix_shape(spark, hand, min_ratings=2).first()
    assert (shape.n_titles, shape.n_users, shape.n_cells) == (4, 5, 8)
    table = {}
    for r in jobs.title_neighbour_table(spark, hand, min_ratings=2).collect():
        table.setdefault(r.title, []).append((r.rank, r.neighbour, round(r.distance, 6)))
    assert sorted(table["Alder"]) == [(1, "Birch", 0.0), (2, "Cedar", 0.52), (3, "Dogwood", 1.0)]
    assert sorted(table["Birch"]) == [(1, "Alder", 0.0), (2, "Cedar", 0.52), (3, "Dogwood", 1.0)]
    assert sorted(table["Cedar"]) == [(1, "Alder", 0.52), (2, "Birch", 0.52), (3, "Dogwood", 1.0)]
    assert sorted(table["Dogwood"]) == [(1, "Alder", 1.0), (2, "Birch", 1.0), (3, "Cedar", 1.0)]


def test_details_and_requests(spark, hand):
    alder = [r for r in jobs.title_details(spark, hand, min_ratings=2).collect() if r.title == "Alder"][0]
    assert (alder.isbn, alder.author, alder.pub_year, alder.publisher) == ("0000000001", None, 1990, "North")
    hits = {r.request_id: r.in_matrix for r in jobs.match_requests(spark, hand, min_ratings=2).collect()}
    assert hits == {1: True, 2: False, 3: False, 4: False, 5: True}
    answers = jobs.answer_lookup_requests(spark, hand, min_ratings=2).collect()
    assert {r.request_id for r in answers} == {1, 2, 3, 4, 5}
    assert all(r.is_fallback == (r.request_id in (2, 3, 4)) for r in answers)
    records = {r.request_id: r for r in jobs.recommendation_records(spark, hand, min_ratings=2).collect()}
    assert records[1].message is None
    assert records[2].message == f"Title not found; recommendations based on '{records[2].seed_title}'"
    assert [x["rank"] for x in records[1].recommendations] == [1, 2, 3]


def test_attribute_neighbours_default_is_alphabetical(spark, hand):
    rows = [r for r in jobs.attribute_recommendations(spark, hand, k=2).collect() if r.request_id == 5]
    assert sorted((r.rank, r.isbn) for r in rows) == [(1, "0000000001"), (1, "0000000002"), (2, "0000000004")]
    assert all(r.distance == 1.0 for r in rows)


def test_attribute_neighbours_by_publisher(spark, hand):
    rows = [r for r in jobs.attribute_recommendations(spark, hand, k=1, feature="publisher").collect() if r.request_id == 5]
    # Birch has 1995 for North; Alder has 1990 for North and 2000 for South.
    assert {r.title for r in rows} == {"Alder"}
    assert all(r.distance == pytest.approx(1 - 1990 / (1990**2 + 2000**2) ** 0.5) for r in rows)


def test_rating_mix_separates_implicit_zeros(spark, hand):
    mix = {r.title: r for r in jobs.title_rating_mix(spark, hand).collect()}
    alder = mix["Alder"]
    assert (alder.n_rows, alder.n_implicit, alder.n_explicit) == (4, 1, 3)
    assert alder.avg_all == pytest.approx(2.5)
    assert alder.avg_explicit == pytest.approx(10.0 / 3.0)
    assert alder.implicit_share == pytest.approx(0.25)
    dogwood = mix["Dogwood"]  # one missing rating: counted as a row, not in the means
    assert (dogwood.n_rows, dogwood.n_implicit, dogwood.n_explicit, dogwood.avg_all) == (3, 0, 2, 10.0)


def test_author_recommendations_merge_listings_before_the_requests_are_answered(spark, hand):
    found = jobs.author_recommendations(spark, hand)
    assert found.count() == found.distinct().count() > 0
    assert not found._jdf.queryExecution().optimizedPlan().toString().startswith("Aggregate")
