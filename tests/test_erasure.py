"""Erasing readers from stored tables.  All readers and requests are made up for the test."""

from __future__ import annotations

from pathlib import Path

import pytest

from ratings_engine.sources.erasure import ReaderTables


@pytest.fixture
def stored(spark, tmp_path):
    tables = ReaderTables(spark, str(tmp_path))
    tables.write("users", spark.createDataFrame([(1, 30.0), (2, float("nan")), (3, None)], "user_id long, age double"))
    tables.write("requests", spark.createDataFrame([(7, 1, "x"), (8, None, "y"), (8, None, "y"), (9, 3, None)], "id long, user_id long, `a.b` string"))
    return tables


def rows(tables, name):
    return sorted((tuple(r) for r in tables.read(name).collect()), key=repr)


def readers(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "user_id long")


def test_listed_readers_are_gone_from_every_file(spark, stored, tmp_path):
    for _ in range(2):
        assert stored.erase(readers(spark, 1, 1, 99, None), ["users"], ["requests"]) == []
        assert [r[0] for r in rows(stored, "users")] == [2, 3]
        assert rows(stored, "requests") == [(7, None, "x"), (8, None, "y"), (8, None, "y"), (9, 3, None)]
    for name in ("users", "requests"):
        left = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / name))
        assert left.where("user_id = 1").count() == 0


def test_list_may_come_from_the_tables_themselves(spark, stored):
    stored.erase(stored.read("users").where("age = 30"), ["users"], ["requests"])
    assert [r[1] for r in rows(stored, "requests")] == [None, None, None, 3]


def test_stop_midway_loses_nothing(spark, stored, monkeypatch):
    before = rows(stored, "requests")
    write = stored.write
    monkeypatch.setattr(stored, "write", lambda name, df: write(name, df) if name == "users" else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stored.erase(readers(spark, 1), ["users"], ["requests"])
    assert [r[0] for r in rows(stored, "users")] == [2, 3] and rows(stored, "requests") == before
    monkeypatch.undo()
    assert stored.erase(readers(spark, 1), ["users"], ["requests"]) == []
    assert rows(stored, "requests")[0] == (7, None, "x")


def test_versions_of_other_runs_are_reported_not_removed(spark, stored, tmp_path):
    later = ReaderTables(spark, str(tmp_path))
    left = later.erase(readers(spark, 1), ["users"], ["requests"])
    assert len(left) == 2 and all(Path(path.removeprefix("file:")).is_dir() for path in left)
    assert [r[0] for r in rows(later, "users")] == [2, 3]
