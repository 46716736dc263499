"""How likely each text is under a word model of the whole corpus.

The model is *stupid backoff* (Brants et al., 2007): a word scores the share of times it
followed the word before it; a pair seen only once counts as unseen, and the word then
scores 0.4 times its share of all words.

Documents are dealt into blocks, and each block counts its distinct n-grams.  The counts are
partitioned by the hash of the n-gram, where those of all blocks are added up: counting and
looking up take one shuffle.  Totals above 1 go back to the blocks that hold the n-gram, by its
place in their list; all others are 1.  Each block then adds up the scores of its documents.

A hash takes eight bytes and a row some more, so n-grams travel in lists, one for each block and
range of hashes.  The number of ranges is fixed: lists, like n-grams, grow in proportion to the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratings_engine.llm.stored import stored
from ratings_engine.llm.words import FOLDED, pieces, sequences, word_hashes

BACKOFF = 0.4
#: Word pairs with fewer occurrences count as unseen.
LEAST_COUNT = 2
BLOCK_BYTES = 16_000_000
#: N-grams are dealt into so many ranges of hashes, as a power of two.
RANGE_BITS = 14


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of all pairs, the second word of each pair, and where each text's words begin."""
    hashes, pairs, second, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    before = 0
    for part in pieces(pa.record_batch([texts], names=["text"]), "text"):
        words, offsets = word_hashes(part.column("text"), FOLDED)
        found, at, _ = sequences(words, offsets, 2)
        hashes.append(words)
        pairs.append(found)
        second.append(at + 1 + before)
        lengths.append(np.diff(offsets))
        before += len(words)
    return np.concatenate(hashes), np.concatenate(pairs), np.concatenate(second), np.cumsum(np.concatenate(lengths))


def block_counts(docs: pa.Table) -> pa.Table:
    """``(block, range, grams, counts)``: how often each word and each pair occurs in the documents of one block."""
    # Sorted in place, as a block's n-grams are several times its text.
    grams = np.concatenate(ngrams(docs.column("text").combine_chunks())[:2])
    grams.sort()
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    grams, counts = grams[starts], np.diff(starts, append=len(grams))
    ranges = (grams >> np.uint64(64 - RANGE_BITS)).astype(np.int64)
    # Equal counts next to each other take hardly any room once compressed.
    order = np.lexsort((counts, ranges))
    grams, counts = grams[order], counts[order]
    ranges, starts = np.unique(ranges, return_index=True)
    ends = pa.array(np.append(starts, len(grams)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (grams.view(np.int64), counts)]
    block = np.full(len(ranges), docs.column("block")[0].as_py(), np.int64)
    return pa.table([pa.array(block), pa.array(ranges), *lists], names=["block", "range", "grams", "counts"])


def add_up(counts: DataFrame) -> DataFrame:
    """``(block, range, places, totals)``: which n-grams of each list occur more than once anywhere, and how often."""
    each = counts.repartition("range").select("range", "block", F.posexplode(F.arrays_zip("grams", "counts")).alias("place", "x"))
    total = F.sum("x.counts").over(Window.partitionBy("range", "gram"))
    totals = each.withColumn("gram", F.col("x.grams")).select("range", "block", "place", total.alias("total")).where("total > 1")
    lists = totals.groupBy("range", "block").agg(F.array_sort(F.collect_list(F.struct("total", "place"))).alias("x"))
    return lists.select("block", "range", F.col("x.place").alias("places"), F.col("x.total").alias("totals"))


def corpus_counts(docs: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block in ascending order and their totals; those without an answer occur once."""
    own = block_counts(docs)
    lists = own.column("grams").combine_chunks()
    grams, starts = lists.flatten().to_numpy().view(np.uint64), lists.offsets.to_numpy()
    totals = np.ones(len(grams), np.int64)
    places = answers.column("places").combine_chunks()
    first = starts[np.searchsorted(own.column("range").to_numpy(), answers.column("range").to_numpy())]
    at = np.repeat(first, np.diff(places.offsets.to_numpy())) + places.flatten().to_numpy()
    totals[at] = answers.column("totals").combine_chunks().flatten().to_numpy()
    order = np.argsort(grams)
    return grams[order], totals[order]


def score_block(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of the documents of one block, short of the size of the corpus, and how often that still has to count."""
    grams, totals = corpus_counts(docs, answers)
    words, pairs, second, offsets = ngrams(docs.column("text").combine_chunks())
    count, together = totals[np.searchsorted(grams, words)], totals[np.searchsorted(grams, pairs)]
    logs, alone = np.log(count), np.ones(len(words), np.int64)
    logs[second] += np.log(BACKOFF)
    seen = together >= LEAST_COUNT
    logs[second[seen]] = np.log(together[seen] / count[second[seen] - 1])
    alone[second[seen]] = 0
    sums, singles = (np.concatenate([[0], np.cumsum(values)]) for values in (logs, alone))
    per_text = [pa.array(total[offsets[1:]] - total[offsets[:-1]]) for total in (sums.astype(float), singles)]
    return pa.table([docs.column("id"), pa.array(np.diff(offsets)), *per_text], names=["id", "n_words", "log_score", "n_alone"])


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, log_score, mean_log_score)`` for every row of ``docs``.

    Words are runs without white space, A-Z read as a-z.  The first word of a text scores its
    share of all words.  Null, empty and blank texts have score 0 and no mean.  Counts cover
    all rows, repeated ones included; ids of any type may repeat or be null.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    # A hash of the text as well deals out rows that share an id.
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(parts))).groupBy("block")
    counts = blocks.applyInArrow(block_counts, "block long, range long, grams array<long>, counts array<long>")
    scored = blocks.cogroup(add_up(counts).groupBy("block")).applyInArrow(score_block, f"id {kind}, n_words long, log_score double, n_alone long")
    scored = stored(scored, "text_scores")
    n_corpus = scored.agg(F.sum("n_words")).first()[0] or 1
    score = F.col("log_score") - F.col("n_alone") * F.log(F.lit(float(n_corpus)))
    mean = F.when(F.col("n_words") > 0, score / F.col("n_words"))
    return scored.select(F.col("id").alias(id_col), "n_words", score.alias("log_score"), mean.alias("mean_log_score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every document under a model of all documents."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
