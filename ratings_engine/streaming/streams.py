"""Structured Streaming jobs over the rating, request and catalogue-delivery streams.

Every job reads its input with ``readStream`` and a declared schema, keeps
its progress and state in a checkpoint folder under the shared work folder,
and runs with ``trigger(availableNow=True)``: it processes everything that
has arrived, in as many micro-batches as the source limits allow, and stops.
Running it again resumes from the checkpoint, so a stopped or crashed run is
finished by the next one without losing or repeating rows.

Exactly-once output comes from one of two sinks:

* the Parquet file sink (append), whose commit log lists only files of
  committed batches;
* a changelog for keyed tables: a streaming aggregation keeps the current
  value of every key in the state store and emits, in ``update`` mode, only
  the keys a micro-batch changed; ``foreachBatch`` writes those rows as one
  folder per batch id, written once however often the batch is replayed
  (see :mod:`ratings_engine.sources.store`).  The table is the newest row of
  each key across the changelog, so a batch costs in proportion to the keys
  it touches, not to the table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ratings_engine.functions.columns import explicit
from ratings_engine.operators import matrix, merges, prepare, recommend
from ratings_engine.plans import jobs
from ratings_engine.sources import feed, store, tables


def _stream_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{store.dataset_root(spark, data_dir)}/streams/{name}"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one input table: a folder of Parquet parts, or a single Parquet file."""
    path = tables.table_path(data_dir, name)
    fs, jpath = store._fs(spark, path)
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(data_dir.rstrip("/"))


def _run(writer, checkpoint: str, path: str | None = None) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(path) if path else query.start()
    handle.awaitTermination()


# ---------------------------------------------------------------- rating stream


def stream_ratings_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append distinct rating rows to the ingested table; identical redeliveries are dropped.

    The dedup state holds every distinct row seen, so copies are recognised
    however far apart they arrive, including across restarts.
    """
    base = _stream_dir(spark, data_dir, "ratings_ingest")
    rows = read_stream(spark, data_dir, "ratings", max_files_per_trigger).dropDuplicates()
    _run(rows.writeStream.format("parquet").outputMode("append"), f"{base}/checkpoint", f"{base}/table")
    return spark.read.schema(tables.RATINGS_SCHEMA).parquet(f"{base}/table")


def _changelog_sink(spark: SparkSession, changelog_dir: str):
    """``foreachBatch`` body: the batch's updated keys, stamped with the batch id, written once."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        store.write_batch_snapshot(spark, stamped, changelog_dir, batch_id)

    return apply


def _newest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("_batch")).alias("_v"), F.max("_batch").alias("_batch")
    )
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "_batch")


def _changelog_parts(spark: SparkSession, changelog_dir: str) -> list[str]:
    """The newest compacted base (if any) and every batch folder written after it."""
    base = store.latest_snapshot(spark, f"{changelog_dir}/compacted")
    batches = store.complete_snapshot_paths(spark, changelog_dir)
    if base is None:
        return batches
    cut = base.rsplit("/", 1)[1]
    return [base] + [p for p in batches if p.rsplit("/", 1)[1] > cut]


def read_changelog(spark: SparkSession, changelog_dir: str, keys: list[str], schema) -> DataFrame:
    """The keyed table: the row of the newest batch for every key of the changelog.

    ``schema`` is the aggregation's output schema, used when nothing has been
    written yet.
    """
    parts = _changelog_parts(spark, changelog_dir)
    if not parts:
        return spark.createDataFrame([], schema)
    return _newest_per_key(spark.read.parquet(*parts), keys).drop("_batch")


def compact_changelog(spark: SparkSession, changelog_dir: str, keys: list[str]) -> str | None:
    """Fold the changelog into one base snapshot so reads stop growing with the number of batches.

    The base is named after the newest batch it covers; readers then take the
    base plus only later batch folders.  Nothing is deleted.
    """
    parts = _changelog_parts(spark, changelog_dir)
    if not parts:
        return None
    newest = parts[-1].rsplit("/", 1)[1]
    folded = _newest_per_key(spark.read.parquet(*parts), keys)
    existing = store.latest_snapshot(spark, f"{changelog_dir}/compacted")
    if existing is not None and existing.rsplit("/", 1)[1] == newest:
        return existing
    return store.write_snapshot(folded, f"{changelog_dir}/compacted", newest)


def _run_changelog(spark: SparkSession, aggregated: DataFrame, base: str, keys: list[str]) -> DataFrame:
    changelog = f"{base}/changelog"
    _run(aggregated.writeStream.outputMode("update").foreachBatch(_changelog_sink(spark, changelog)), f"{base}/checkpoint")
    return read_changelog(spark, changelog, keys, aggregated.schema)


def stream_latest_ratings(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current rating per (reader, edition) up to date; each batch writes only the pairs it changed."""
    base = _stream_dir(spark, data_dir, "latest_ratings")
    rows = read_stream(spark, data_dir, "ratings", max_files_per_trigger)
    table = _run_changelog(spark, merges.latest_aggregate(rows), base, ["user_id", "isbn"])
    return merges.latest_columns(table)


def _titled_explicit_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    books = tables.books(spark, data_dir)
    rows = read_stream(spark, data_dir, "ratings", max_files_per_trigger).where(explicit(F.col("rating")))
    return rows.join(prepare.title_pairs(books, keep_null_titles=False), "isbn", "inner")


def stream_title_rating_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running explicit rating count and mean per title, from checkpointed aggregation state."""
    base = _stream_dir(spark, data_dir, "title_rating_counts")
    counts = (
        _titled_explicit_stream(spark, data_dir, max_files_per_trigger)
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("s"))
    )
    table = _run_changelog(spark, counts, base, ["title"])
    return table.select("title", "n_ratings", (F.col("s") / F.col("n_ratings")).alias("avg_rating"))


CROSSING_STATE = "smallest ARRAY<LONG>"
CROSSING_OUTPUT = "title STRING, crossed_us LONG"


def _crossing_fn(min_ratings: int):
    """Per title: keep the ``min_ratings`` earliest arrival times, and report the last of them when it changes.

    Times are epoch microseconds, so state and output do not depend on the
    session time zone.  Each group's rows arrive as an iterator of chunks and
    only the ``min_ratings`` smallest values are kept, so a hot title never
    needs its whole batch in memory at once.
    """

    def update(key, chunks, state: GroupState):
        smallest = pd.Series(list(state.get[0]) if state.exists else [], dtype="int64")
        before = smallest.max() if len(smallest) >= min_ratings else None
        for pdf in chunks:
            smallest = pd.concat([smallest, pdf["ingested_us"].astype("int64")], ignore_index=True).nsmallest(min_ratings)
        state.update(([int(t) for t in smallest],))
        if len(smallest) >= min_ratings and smallest.max() != before:
            yield pd.DataFrame({"title": [key[0]], "crossed_us": [int(smallest.max())]})

    return update


def stream_popularity_crossings(
    spark: SparkSession, data_dir: str, min_ratings: int = matrix.DEFAULT_MIN_RATINGS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arrival time at which each title reaches the popularity threshold, whatever order the files come in.

    The crossing time is the ``min_ratings``-th smallest ``ingested_at`` seen, so
    the state of a title is bounded by that many times.  Earlier rows in a
    later file can only move a crossing back: each correction is appended, and
    the least time reported for a title is the valid one.
    """
    base = _stream_dir(spark, data_dir, f"popularity_crossings_m{min_ratings}")
    rows = _titled_explicit_stream(spark, data_dir, max_files_per_trigger).select(
        "title", F.unix_micros("ingested_at").alias("ingested_us")
    )
    crossings = rows.groupBy("title").applyInPandasWithState(
        _crossing_fn(min_ratings), CROSSING_OUTPUT, CROSSING_STATE, "append", GroupStateTimeout.NoTimeout
    )
    _run(crossings.writeStream.format("parquet").outputMode("append"), f"{base}/checkpoint", f"{base}/table")
    stored = spark.read.schema(CROSSING_OUTPUT).parquet(f"{base}/table")
    stored = stored.groupBy("title").agg(F.min("crossed_us").alias("crossed_us"))
    return stored.select("title", F.timestamp_micros("crossed_us").alias("crossed_at"))


LATE_ALLOWANCE = "48 hours"


def stream_daily_rating_volume(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings per UTC day of ``rated_at``; rows arriving over 48 hours after the day ends count as late.

    Lateness is judged per row from its own ``ingested_at``, so the counts do
    not depend on arrival order; the aggregation state is one row per day.
    """
    base = _stream_dir(spark, data_dir, "daily_rating_volume")
    rows = read_stream(spark, data_dir, "ratings", max_files_per_trigger).where(F.col("rated_at").isNotNull())
    day = F.window("rated_at", "1 day")
    on_time = F.col("ingested_at") <= F.col("w.end") + F.expr(f"INTERVAL {LATE_ALLOWANCE}")
    volume = (
        rows.withColumn("w", day)
        .groupBy("w")
        .agg(
            F.count(F.when(on_time, F.lit(1))).alias("n_ratings"),
            F.count(F.when(on_time & explicit(F.col("rating")), F.lit(1))).alias("n_explicit"),
            F.count(F.when(~on_time, F.lit(1))).alias("n_late"),
        )
    )
    stored = _run_changelog(spark, volume, base, ["w"])
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("w.start")) / F.lit(86_400_000_000)).cast("int"))
    return stored.select(utc_day.alias("day"), "n_ratings", "n_explicit", "n_late")


# ---------------------------------------------------------------- catalogue deliveries


def stream_catalogue_feed(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply delivery files as they arrive: quarantine broken lines, keep the newest line per ISBN.

    Two queries share the stream: one appends broken lines to the quarantine
    table, the other keeps the winning delivery per ISBN in aggregation state
    and writes the ISBNs each batch changed.  The catalogue is the starting
    listings merged with the winners, so a newer file always beats an older
    one, in whatever order the files arrive.
    """
    base = _stream_dir(spark, data_dir, "catalogue_feed")
    books = tables.books(spark, data_dir)
    lines = read_stream(spark, data_dir, "catalogue_feed", max_files_per_trigger)
    parsed, broken = feed.split_feed(lines)
    _run(broken.writeStream.format("parquet").outputMode("append"), f"{base}/quarantine_checkpoint", f"{base}/quarantine")
    winners = _run_changelog(spark, merges.latest_delivery(parsed), base, ["isbn"])
    merged = merges.merge_catalogue(merges.initial_catalogue(books), merges.delivery_rows(winners))
    return merged.select(*merges.CATALOGUE_COLUMNS)


# ---------------------------------------------------------------- lookup requests


def stream_lookup_requests(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = matrix.DEFAULT_MIN_RATINGS,
    k: int = jobs.K,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer requests as they arrive against the stored neighbour table; append answers once each.

    The neighbour table, details and numbered popular titles are static
    sides of stream-static joins; request ids are deduplicated with
    checkpointed state, so a redelivered request is never answered twice.
    """
    base = _stream_dir(spark, data_dir, f"lookup_requests_m{min_ratings}_k{k}")
    ratings, books = tables.ratings(spark, data_dir), tables.books(spark, data_dir)
    popular = matrix.popular_titles(matrix.rating_counts(ratings, books), min_ratings)
    neighbours = jobs.neighbour_table(spark, data_dir, min_ratings, k)
    details = recommend.title_details(ratings, books, popular)
    requests = read_stream(spark, data_dir, "lookup_requests", max_files_per_trigger)
    answers = recommend.answer_requests(recommend.seed_requests(requests, popular), neighbours, details)
    _run(answers.writeStream.format("parquet").outputMode("append"), f"{base}/checkpoint", f"{base}/table")
    return spark.read.schema(answers.schema).parquet(f"{base}/table")
