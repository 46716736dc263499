"""Stored snapshots: readers see only complete snapshots; replays rebuild the same one."""

from __future__ import annotations

import os
import tempfile

from ratings_engine.sources import sinks, store


def test_incomplete_snapshot_is_ignored(spark):
    table = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    first = store.write_snapshot(spark.range(3), table, store.batch_snapshot_name(0))
    # A crashed writer leaves a later folder without the commit marker.
    os.makedirs(f"{table}/{store.batch_snapshot_name(1)}")
    assert store.latest_snapshot(spark, table) == first
    assert store.read_latest(spark, table).count() == 3


def test_replayed_batch_is_written_once(spark):
    table = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    store.write_batch_snapshot(spark, spark.range(2), table, 0)
    first = store.write_batch_snapshot(spark, spark.range(5), table, 1)
    assert store.write_batch_snapshot(spark, spark.range(7), table, 1) == first
    assert store.read_latest(spark, table, before=store.batch_snapshot_name(1)).count() == 2
    assert store.read_latest(spark, table).count() == 5


def test_replay_after_a_crashed_write_uses_a_fresh_folder(spark):
    table = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    store.write_batch_snapshot(spark, spark.range(2), table, 0)
    # A crash left batch 1's folder without the commit marker.
    os.makedirs(f"{table}/{store.batch_snapshot_name(1)}")
    path = store.write_batch_snapshot(spark, spark.range(5), table, 1)
    assert path != f"{table}/{store.batch_snapshot_name(1)}"
    assert store.latest_snapshot(spark, table) == path
    assert store.read_latest(spark, table, before=store.batch_snapshot_name(2)).count() == 5
    assert store.read_latest(spark, table, before=store.batch_snapshot_name(1)).count() == 2


def test_records_keep_null_fields(spark):
    folder = tempfile.mkdtemp(prefix="records-", dir="/tmp") + "/out"
    df = spark.createDataFrame([(1, None, [(1, None)])], "request_id bigint, message string, recs array<struct<rank:bigint,title:string>>")
    sinks.write_records(df, folder)
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".json"))
    assert '"message":null' in text and '"title":null' in text
    assert sinks.read_records(spark, folder, df.schema).collect() == df.collect()


def test_fingerprint_follows_the_input_files(spark):
    folder = tempfile.mkdtemp(prefix="inputs-", dir="/tmp") + "/ratings.parquet"
    spark.range(3).write.parquet(folder)
    first = store.input_fingerprint(spark, [folder])
    assert store.input_fingerprint(spark, [folder]) == first
    spark.range(2).write.mode("append").parquet(folder)
    assert store.input_fingerprint(spark, [folder]) != first
    assert store.input_fingerprint(spark, [folder + "-missing"]) != first


def test_positions_are_dense_without_shared_shuffles(spark):
    from ratings_engine.operators.recommend import ordered_positions

    values = spark.range(1_000_000).selectExpr("md5(string(id)) AS title")
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        row = ordered_positions(values, "title").selectExpr("count(DISTINCT position)", "min(position)", "max(position)").first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert tuple(row) == (1_000_000, 0, 999_999)


def test_new_requests_leave_the_neighbour_table_in_use(spark, sf001, tmp_path):
    from ratings_engine.plans import jobs
    from ratings_engine.sources import store

    for name in ("ratings", "books", "lookup_requests"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    args = (spark, str(tmp_path), 50, 5)
    answered = jobs.answer_lookup_requests(*args).select("request_id").distinct().count()
    before = store.complete_snapshot_paths(spark, jobs._neighbour_dir(*args))
    extra = spark.read.parquet(f"{sf001}/lookup_requests.parquet").limit(5).selectExpr("request_id + 10000000 AS request_id", "title", "user_id", "requested_at")
    extra.write.mode("append").parquet(f"{tmp_path}/lookup_requests.parquet")
    assert jobs.answer_lookup_requests(*args).select("request_id").distinct().count() > answered
    assert store.complete_snapshot_paths(spark, jobs._neighbour_dir(*args)) == before
