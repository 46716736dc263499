"""The table of current ratings takes in new files only, in any order."""

from __future__ import annotations

import datetime as dt

from ratings_engine.plans import jobs


def test_new_files_merge_into_the_stored_table(spark, tmp_path):
    def deliver(rating: float, day: int) -> None:
        time = dt.datetime(2005, 1, day)
        rows = spark.createDataFrame([(1, "a", rating, time, time)], "user_id long, isbn string, rating double, rated_at timestamp, ingested_at timestamp")
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/ratings.parquet")

    def current() -> list[tuple]:
        return [(r.rating, r.rated_at.day, r.n_rows) for r in jobs.latest_ratings(spark, str(tmp_path)).collect()]

    deliver(5.0, 10)
    assert current() == [(5.0, 10, 1)]
    deliver(7.0, 20)
    assert current() == [(7.0, 20, 2)]
    assert current() == [(7.0, 20, 2)]
    deliver(1.0, 5)
    assert current() == [(7.0, 20, 3)]
    changed = spark.createDataFrame([(2, "b", 3.0, None, None)], "user_id long, isbn string, rating double, rated_at timestamp, ingested_at timestamp")
    changed.write.mode("overwrite").parquet(f"{tmp_path}/ratings.parquet")
    assert [(r.user_id, r.n_rows) for r in jobs.latest_ratings(spark, str(tmp_path)).collect()] == [(2, 1)]
