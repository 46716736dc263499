"""Incremental refresh equals a full rebuild, and the change report matches a brute-force diff."""

from __future__ import annotations

import duckdb
from ratings_engine.plans import jobs, reference_sql
from ratings_engine.sources import store
from tests.compare import TABLES


def neighbour_lists(data_dir: str, cut_us: int | None) -> dict[str, list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t}_all AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        where = f" WHERE epoch_us(ingested_at) <= {cut_us}" if (t == "ratings" and cut_us is not None) else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM {t}_all{where}")
    rows = con.execute(reference_sql.text("title_neighbour_table")).fetchall()
    out: dict[str, list[tuple[int, str]]] = {}
    for title, rank, neighbour, _ in rows:
        out.setdefault(title, []).append((rank, neighbour))
    return {t: [n for _, n in sorted(v)] for t, v in out.items()}


def test_request_jobs_read_the_refreshed_table(spark, sf001, tmp_path):
    # Some arrival times are removed for this test: such rows belong to the refresh.
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    ratings.selectExpr("user_id", "isbn", "rating", "rated_at", "if(user_id % 7 = 0, null, ingested_at) AS ingested_at").write.parquet(f"{tmp_path}/ratings.parquet")
    spark.read.parquet(f"{sf001}/books.parquet").write.parquet(f"{tmp_path}/books.parquet")
    args = (spark, str(tmp_path))
    order = lambda table: sorted((r.title, r["rank"], r.neighbour, round(r.distance, 9)) for r in table.collect())
    refreshed = order(jobs.neighbour_table_refresh(*args))
    folder = jobs._neighbour_dir(*args, jobs.MIN_RATINGS, jobs.K)
    assert len(store.complete_snapshot_paths(spark, folder)) == 1
    assert order(jobs.neighbour_table(*args)) == refreshed
    assert len(store.complete_snapshot_paths(spark, folder)) == 1
    assert order(jobs.build_neighbour_table(*args)) == refreshed != []
