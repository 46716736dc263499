"""Forgetting readers: stored tables are replaced by versions that no longer name them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.sources import store


class ReaderTables:
    """Stored tables with a ``user_id`` column, from which readers can be erased.

    Each table is a folder of snapshots below ``root``.  Only snapshots written through
    the same object are ever removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._written: dict[str, list[str]] = {}

    def write(self, name: str, rows: DataFrame) -> None:
        """Store ``rows`` as the newest version of a table; earlier versions stay."""
        self._written.setdefault(name, []).append(store.write_snapshot(rows, f"{self.root}/{name}"))

    def read(self, name: str) -> DataFrame:
        table = store.read_latest(self.spark, f"{self.root}/{name}")
        if table is None:
            raise ValueError(f"no stored table {name}")
        return table

    def all_rows(self, names: list[str]) -> DataFrame:
        """The rows of several tables with their ``table_name``; columns that a table lacks are NULL."""
        tables = [self.read(name).select(F.lit(name).alias("table_name"), "*") for name in names]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)

    def erase(self, readers: DataFrame, remove: list[str], blank: list[str]) -> list[str]:
        """Erase everyone in ``readers`` (``user_id``) and return the folders that may still name them.

        Their rows leave the tables of ``remove``; in those of ``blank`` they stay, without the
        id.  All other rows stay as they are, repeated ones and those without an id included.

        Old versions are removed only once every table has its new one, so a stop at any time loses
        no rows, and the same call can be made again.  Versions that were
        written elsewhere, or by a run that stopped, are left in place and returned: whoever keeps
        the tables has to remove them.
        """
        listed = readers.where("user_id is not null").select("user_id").distinct()
        for name in remove:
            self.write(name, self.read(name).join(listed, "user_id", "left_anti"))
        for name in blank:
            self.write(name, _without_ids(self.read(name), listed))
        return [path for name in [*remove, *blank] for path in self._drop_old(name)]

    def _drop_old(self, name: str) -> list[str]:
        """Remove earlier versions of a table that this object wrote, and return what is left of others."""
        written = self._written[name]
        while len(written) > 1:
            store.remove_snapshot(self.spark, written[0])
            del written[0]
        return [path for path in store.snapshot_folders(self.spark, f"{self.root}/{name}") if path != written[0]]


def _without_ids(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """``rows`` with ``user_id`` NULL where it is listed.  Rows that have none skip the join, where they would all share a key."""
    marked = rows.where("user_id is not null").alias("r").join(listed.alias("l"), F.col("r.user_id") == F.col("l.user_id"), "left")
    kept = F.when(F.col("l.user_id").isNull(), F.col("r.user_id")).alias("user_id")
    named = marked.select(*[kept if c == "user_id" else F.col(f"r.`{c}`") for c in rows.columns])
    return named.unionByName(rows.where("user_id is null"))
