"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each ``sql/<job>.sql`` file reads the input tables as views named ``books``,
``users``, ``ratings``, ``lookup_requests`` and ``catalogue_feed`` and returns
the job's rows under the job's default parameters.  Where the jobs avoid an
all-pairs product, the SQL deliberately uses one (brute force), so the test
also checks the shortcuts.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: text(n) for n in names()}
