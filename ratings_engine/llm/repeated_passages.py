"""Removal of passages that an earlier document already holds.

Every run of 50 consecutive words is a *window* with a Rabin-Karp hash.  A word is
removed when a window over it also starts in a document with a smaller id;
overlapping windows merge into maximal intervals.  Windows are compared on the
documents as they came, so the result does not depend on any order of work.

Most windows occur once, and shuffling them all would move many times the corpus.
Each window therefore has an *anchor*: the least hash among its 10-word runs.
Equal windows have equal anchors, and neighbouring windows mostly share theirs, so
there are about 20 times fewer anchors than words.  Only windows whose
anchor occurs in several documents can be repeated, and only those are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.llm.stored import stored
from ratings_engine.llm.words import AS_WRITTEN, pieces, sequences, word_hashes

WINDOW = 50
ANCHOR = 10
#: A document: its id, and the hash of its text in case rows repeat an id with another text.
KEY = ["id", "version"]


def sliding_least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` consecutive values."""
    width = 1
    while 2 * width <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (n - width)], values[n - width :])


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, anchor and first word (within its text) of every window, and where each text's windows begin."""
    hashes, offsets = word_hashes(texts, AS_WRITTEN)
    found, at, bounds = sequences(hashes, offsets, WINDOW)
    if not len(found):
        return found, found, at, bounds
    runs, run_at, _ = sequences(hashes, offsets, ANCHOR)
    by_word = np.zeros(len(hashes), np.uint64)
    by_word[run_at] = runs
    anchors = sliding_least(by_word, WINDOW - ANCHOR + 1)[at]
    return found.view(np.int64), anchors.view(np.int64), at - np.repeat(offsets[:-1], np.diff(bounds)), bounds


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            _, anchors, _, bounds = windows(part.column("text"))
            own = [np.unique(anchors[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            row = pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own]))
            values = np.concatenate([np.zeros(0, np.int64), *own])
            yield pa.RecordBatch.from_arrays([*(part.column(k).take(row) for k in KEY), pa.array(values)], names=[*KEY, "anchor"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            found, anchors, first, bounds = windows(part.column("text"))
            wanted = part.column("anchors")
            keep = [np.isin(anchors[a:b], wanted[i].values.to_numpy()) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
            keep = np.flatnonzero(np.concatenate([np.zeros(0, bool), *keep]))
            row = pa.array(np.searchsorted(bounds, keep, "right") - 1)
            columns = [*(part.column(k).take(row) for k in KEY), pa.array(found[keep]), pa.array(first[keep].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*KEY, "window", "first"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            rows = []
            for text, firsts in zip(part.column("text"), part.column("firsts")):
                words = (text.as_py() or "").encode().split()
                edges = np.zeros(len(words) + 1, np.int64)
                if firsts.is_valid:
                    first = firsts.values.to_numpy()
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + WINDOW, -1)
                covered = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2)
                kept = b" ".join(w for w, gone in zip(words, covered) if not gone)
                rows.append((len(words), [{"start": a, "end": b} for a, b in turns.tolist()], kept.decode()))
            n_words, removed, kept = zip(*rows)
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n_words, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.string())],
                names=["id", "n_words", "removed", "text"],
            )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, removed, text)`` for every row of ``docs``.

    ``removed`` lists the removed intervals as word indices (end exclusive), and
    ``text`` has the words that stay, joined by single spaces.  Null, empty and blank
    texts have no words; texts under 50 words are never cut.  Rows that repeat
    an id are one document.  A row with a null id is compared with nothing and
    stays whole.  Ids must be integers; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    known = texts.where("id is not null")
    anchors = stored(known.mapInArrow(_anchors, "id long, version long, anchor long"), "passage_anchors")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    wanted = anchors.join(shared, "anchor").groupBy(*KEY).agg(F.collect_set("anchor").alias("anchors"))
    found = known.join(wanted, KEY).select(*KEY, "text", "anchors")
    found = stored(found.mapInArrow(_candidates, "id long, version long, window long, first int"), "passage_windows")

    owners = found.groupBy("window").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    again = found.join(owners, "window").where("id > owner")
    again = again.groupBy(*KEY).agg(F.collect_list("first").alias("firsts"))
    rows = texts.join(again, KEY, "left").select("id", "text", "firsts")
    spans = "array<struct<start: long, end: long>>"
    return rows.mapInArrow(_without, f"id long, n_words long, removed {spans}, text string").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier documents hold, and a digest of the rest."""
    cut = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
