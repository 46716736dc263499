"""Streaming jobs fed in many micro-batches, stopped and restarted, end equal to the batch answer."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from ratings_engine.sources import tables
from ratings_engine.streaming import streams
from tests.compare import diff, norm

STATIC = ["books", "users"]


def _copy_static(spark, source: str, target: str) -> None:
    for name in STATIC:
        tables.read_table(spark, source, name).coalesce(1).write.parquet(f"{target}/{name}.parquet")


def _deliver(spark, df, path: str, parts: list) -> None:
    """Write ``df`` as one new file per part, in order, so files arrive one after another."""
    for cond in parts:
        df.where(cond).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def split_dir(spark, sf001):
    """A copy of the sf0.01 tables with ratings, requests and deliveries split into several files.

    Ratings arrive in ingested_at order, four files; requests in two files with
    every redelivered copy in the later one; delivery files newest first.
    """
    target = tempfile.mkdtemp(prefix="split-", dir="/tmp") + "/data"
    _copy_static(spark, sf001, target)
    ratings = tables.ratings(spark, sf001)
    cuts = ratings.agg(F.percentile_approx(F.unix_micros("ingested_at"), [0.25, 0.5, 0.75])).first()[0]
    us = F.unix_micros("ingested_at")
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (us > F.lit(lo))
        if hi is not None:
            cond = cond & (us <= F.lit(hi))
        parts.append(cond)
    target_ratings = f"{target}/ratings.parquet"
    _deliver(spark, ratings, target_ratings, parts[:2])
    requests = tables.lookup_requests(spark, sf001)
    # Every request once in the first file, and the redelivered copies again in the second.
    firsts = requests.dropDuplicates(["request_id"])
    firsts.coalesce(1).write.parquet(f"{target}/lookup_requests.parquet")
    requests.exceptAll(firsts).coalesce(1).write.mode("append").parquet(f"{target}/lookup_requests.parquet")
    feed = tables.catalogue_feed(spark, sf001)
    names = sorted(r[0] for r in feed.select("file_name").distinct().collect())
    _deliver(spark, feed, f"{target}/catalogue_feed.parquet", [F.col("file_name") == n for n in reversed(names)])
    return {"dir": target, "ratings": ratings, "rest": parts[2:]}


def normalised(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


STREAM_JOBS = [
    "stream_ratings_ingest",
    "stream_latest_ratings",
    "stream_title_rating_counts",
    "stream_popularity_crossings",
    "stream_daily_rating_volume",
]


def test_compacted_changelog_reads_the_same(spark, split_dir):
    data_dir = split_dir["dir"]
    before = streams.stream_latest_ratings(spark, data_dir, max_files_per_trigger=1)
    changelog = f"{streams._stream_dir(spark, data_dir, 'latest_ratings')}/changelog"
    assert streams.compact_changelog(spark, changelog, ["user_id", "isbn"]) is not None
    after = streams.stream_latest_ratings(spark, data_dir, max_files_per_trigger=1)
    assert normalised(after) == normalised(before)


def test_a_later_file_with_earlier_arrivals_moves_a_crossing_back(spark, tmp_path):
    books = spark.createDataFrame([("0000000001", "One")], "isbn string, title string")
    for column in ("author", "year_of_publication", "publisher", "image_url_s", "image_url_m", "image_url_l"):
        books = books.withColumn(column, F.lit(None).cast("string"))
    books.write.parquet(f"{tmp_path}/books.parquet")
    for hours in ((10, 11), (1, 2)):
        rows = spark.createDataFrame([(h, f"2005-01-01 {h:02d}:00:00") for h in hours], "user_id long, at string")
        rows = rows.selectExpr("user_id", "'0000000001' AS isbn", "5D AS rating", "timestamp(at) AS rated_at", "timestamp(at) AS ingested_at")
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/ratings.parquet")
        found = streams.stream_popularity_crossings(spark, str(tmp_path), min_ratings=2).collect()
        assert [(r.title, r.crossed_at.hour) for r in found] == [("One", hours[1])]
