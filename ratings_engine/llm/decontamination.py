"""Documents that hold benchmark passages, also with some words replaced.

A *spaced seed* hashes only the marked positions of a short run of words, so a word
replaced at an unmarked position does not change it.  Seeds of every position of
every document are looked up among the seeds of the benchmark; around each hit the
document is laid over the benchmark item and compared word by word.

The benchmark is a query set: it is read in blocks of bounded size, and each
block is sent to the tasks that scan the documents.  A benchmark of any size is
covered, with one more scan for each further block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.llm.words import PLAIN, mix, pieces, word_hashes

#: Positions that count in each seed.
MASKS = ((0, 1, 2, 3), (0, 1, 3, 4), (0, 2, 3, 5), (0, 1, 4, 6))
#: Least number of equal words in an overlap; an item with fewer words must match whole.
LEAST_WORDS = 12
#: Least share of equal words in an overlap.
LEAST_SHARE = 0.75
BLOCK_BYTES = 8_000_000
FILTER_BITS = 22


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the marked words at every position where the whole mask fits."""
    n = max(len(words) - mask[-1], 0)
    value = np.full(n, len(mask) * 8 + mask[-1], np.uint64)
    for place in mask:
        value = mix(value + words[place : place + n])
    return value


def overlap(same: np.ndarray, least: int) -> tuple[int, int]:
    """The stretch with the most equal words of all that have ``least`` of them and a share of ``LEAST_SHARE``.

    It begins and ends with an equal word; ``(0, 0)`` if there is none.
    """
    at = np.flatnonzero(same)
    if len(at) < max(least, 1):
        return 0, 0
    # From equal word i to equal word j the share is large enough where after[j] >= before[i].
    count = np.arange(len(at))
    before, after = count - LEAST_SHARE * at, count + 1 - LEAST_SHARE * (at + 1)
    first = np.searchsorted(-np.minimum.accumulate(before), -after)
    n = count + 1 - first
    last = int(np.argmax(n))
    return (int(at[first[last]]), int(at[last]) + 1) if n[last] >= least else (0, 0)


def _finder(ids: list[int], texts: list[str]) -> Callable:
    """A function for ``mapInArrow`` that looks for these benchmark items."""
    items, bounds = word_hashes(pa.array(texts, pa.string()), PLAIN)
    item_of = np.repeat(np.arange(len(ids)), np.diff(bounds))
    tables = []
    for mask in MASKS:
        value = seeds(items, mask)
        at = np.flatnonzero(item_of[: len(value)] == item_of[mask[-1] :])
        order = at[np.argsort(value[at], kind="stable")]
        tables.append((mask, value[order], order))

    def matches(words: np.ndarray, hits: Iterator[tuple[int, int]]) -> dict[int, tuple[int, int, int]]:
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in hits:
            start, end = int(bounds[item]), int(bounds[item + 1])
            low, high = max(start, start - shift), min(end, start - shift + len(words))
            same = items[low:high] == words[low - start + shift : high - start + shift]
            a, b = overlap(same, min(LEAST_WORDS, end - start))
            n = int(same[a:b].sum())
            if n > best.get(item, (0,))[0]:
                best[item] = (n, low - start + shift + a, low - start + shift + b)
        return best

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = []
        for _, values, _ in tables:
            known = np.zeros(1 << FILTER_BITS, bool)
            known[values >> np.uint64(64 - FILTER_BITS)] = True
            filters.append(known)
        for batch in batches:
            for part in pieces(batch, "text"):
                words, offsets = word_hashes(part.column("text"), PLAIN)
                hits = []
                for (mask, values, places), known in zip(tables, filters):
                    value = seeds(words, mask)
                    at = np.flatnonzero(known[value >> np.uint64(64 - FILTER_BITS)])
                    low, high = (np.searchsorted(values, value[at], side) for side in ("left", "right"))
                    at, count, low = np.repeat(at, high - low), high - low, np.repeat(low, high - low)
                    place = places[low + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)]
                    doc = np.searchsorted(offsets, at, "right") - 1
                    item = item_of[place]
                    hits.append(np.stack([doc, item, at - offsets[doc] - (place - bounds[item])], axis=1))
                hits = np.unique(np.concatenate(hits), axis=0)
                rows = []
                for doc in np.unique(hits[:, 0]):
                    own = words[offsets[doc] : offsets[doc + 1]]
                    near = hits[np.searchsorted(hits[:, 0], doc) : np.searchsorted(hits[:, 0], doc, "right"), 1:]
                    rows += [(doc, ids[item], *found) for item, found in matches(own, near.tolist()).items()]
                doc, *rest = (np.array(c, np.int64) for c in (zip(*rows) if rows else [[]] * 5))
                columns = [part.column("id").take(pa.array(doc)), *map(pa.array, rest)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "item_id", "n_same", "start", "end"])

    return find


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """The items in blocks of bounded size, without the whole benchmark on the driver at once."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("id is not null and text is not null").distinct().toLocalIterator():
        if ids and size + len(row.text) > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text)
    if ids:
        yield ids, texts


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, item_id, n_same, start, end)``: each document with each benchmark item it holds.

    ``start`` and ``end`` bound the longest overlap, as word indices in the document,
    and ``n_same`` counts its equal words.  Words are runs of letters and digits;
    case and punctuation do not matter.  Documents without words match nothing, nor do
    items of fewer than four words: texts that short stand in many clean documents.  A repeated document row is reported once for each row, a repeated
    item once.  ``benchmark`` has integer ``item_id`` and ``text``; rows with a null in
    either are ignored, as are other columns.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text")
    schema = "id long, item_id long, n_same long, start long, end long"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, block in _blocks(items):
        found = found.unionByName(texts.mapInArrow(_finder(ids, block), schema))
    return found.withColumnRenamed("id", id_col)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
