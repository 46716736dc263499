"""Stored tables: immutable Parquet snapshots with an atomic switch to the newest one.

A table is a folder of snapshot folders.  Each write goes to a new snapshot
folder, and the Parquet commit protocol writes ``_SUCCESS`` only once every
task has committed, so readers take the newest snapshot that has the marker.
A crashed or stopped write leaves a folder without it, which readers skip:
replacing a table is atomic, and a rerun never sees half a table.

Streaming jobs name snapshots by micro-batch id.  A batch replayed after a
restart finds its snapshot complete and skips it, or finds it incomplete and
writes the same rows under a fresh suffix; nothing is ever overwritten or
deleted.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``; it is read from the session and only set when it is
missing (local sessions, tests).
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ratings_engine import __version__

SUCCESS = "_SUCCESS"


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and streaming checkpoints.

    Taken from ``spark.checkpoint.dir``; when the session has none, a folder
    below the SQL warehouse is used and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ratings_engine"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tables derived from one input folder (inputs never mix).

    The engine version is part of the path, so stored tables and streaming
    state written by another version of the code are never picked up.
    """
    tag = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/ratings_engine-{__version__}/{tag}"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short hash of every file under ``paths`` (name, length, modification time).

    Tables derived from the inputs are stored under it, so a stored table is
    reused only while its inputs are unchanged; any new, rewritten or removed
    file leads to a new folder and a rebuild.
    """
    parts = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        if not fs.exists(jpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _complete_snapshots(spark: SparkSession, table_dir: str) -> list[str]:
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, SUCCESS)):
                names.append(child.getName())
    return sorted(names)


def new_snapshot_name() -> str:
    """Name of a batch snapshot: sorts by creation time, unique across writers."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def batch_snapshot_name(batch_id: int) -> str:
    """Name of a streaming micro-batch snapshot; replays of one batch reuse it."""
    return f"b-{batch_id:012d}"


def write_snapshot(df: DataFrame, table_dir: str, name: str | None = None) -> str:
    """Write ``df`` as a new snapshot folder of the table and return its path (never overwrites)."""
    path = f"{table_dir}/{name or new_snapshot_name()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_batch_snapshot(spark: SparkSession, df: DataFrame, table_dir: str, batch_id: int) -> str:
    """Write the snapshot of one micro-batch once, however often the batch is replayed."""
    name = batch_snapshot_name(batch_id)
    done = [n for n in _complete_snapshots(spark, table_dir) if n == name or n.startswith(f"{name}-")]
    if done:
        return f"{table_dir}/{done[0]}"
    fs, jpath = _fs(spark, f"{table_dir}/{name}")
    if fs.exists(jpath):
        name = f"{name}-{uuid.uuid4().hex[:8]}"
    return write_snapshot(df, table_dir, name)


def latest_snapshot(spark: SparkSession, table_dir: str, before: str | None = None) -> str | None:
    """Path of the newest complete snapshot, optionally only among names below ``before``."""
    names = _complete_snapshots(spark, table_dir)
    if before is not None:
        names = [n for n in names if n < before]
    return f"{table_dir}/{names[-1]}" if names else None


def read_latest(spark: SparkSession, table_dir: str, schema=None, before: str | None = None) -> DataFrame | None:
    path = latest_snapshot(spark, table_dir, before)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def snapshot_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Every snapshot folder of a table, those that stopped writes left behind included."""
    fs, jpath = _fs(spark, table_dir)
    return sorted(f"{table_dir}/{s.getPath().getName()}" for s in fs.listStatus(jpath) if s.isDirectory())


def remove_snapshot(spark: SparkSession, path: str) -> None:
    """Remove a snapshot folder.  Only for snapshots that the caller wrote itself in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def complete_snapshot_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of every complete snapshot folder of a table, oldest first."""
    return [f"{table_dir}/{n}" for n in _complete_snapshots(spark, table_dir)]


def store_and_reload(spark: SparkSession, df: DataFrame, table_dir: str) -> DataFrame:
    """Write a snapshot and return a DataFrame over the stored rows (lineage cut)."""
    path = write_snapshot(df, table_dir)
    return spark.read.schema(df.schema).parquet(path)
