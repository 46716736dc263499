"""Language of a text, from a small convolutional network over bytes.

Filters two, three and four bytes wide slide over windows of 256 bytes.  The
strongest response of each filter in a window, through one linear layer and a
softmax, gives the probability of each language; a document has the mean over all of
its windows.  The network is trained in numpy on a bounded sample of labelled text
and then applied to whole texts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_engine.llm.words import pieces, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
UNDETERMINED = "und"
#: At most this many labelled documents are used for training, spread evenly over the languages.
SAMPLE = 4000
EPOCHS = 6
BATCH = 64
#: A-Z read as a-z, so that text in capitals looks like any other.
BYTE_CLASS = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class Network:
    """Filter weights by width (offset, byte, filter), and the linear layer on top."""

    languages: list[str]
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of each filter in each window, and where it lies."""
        best, where = [], []
        for weights, bias in zip(self.filters, self.biases):
            span = WINDOW - len(weights) + 1
            total = weights[0][windows[:, :span]]
            for k in range(1, len(weights)):
                total += weights[k][windows[:, k : k + span]]
            where.append(total.argmax(axis=1))
            best.append(np.take_along_axis(total, where[-1][:, None], axis=1)[:, 0] + bias)
        return np.maximum(np.concatenate(best, axis=1), 0), where

    def probabilities(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.dense + self.bias
        raised = np.exp(logits - logits.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each text filled up with zeros, and each text's first window."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    windows = np.zeros(int(bounds[-1]) * WINDOW, np.uint8)
    windows[np.arange(len(data)) + np.repeat(bounds[:-1] * WINDOW - offsets[:-1], lengths)] = BYTE_CLASS[data]
    return windows.reshape(-1, WINDOW), bounds


def fit(texts: list[str], languages: list[str], seed: int = 0) -> Network:
    """Train on one window of each text, by stochastic gradient descent with Adam."""
    names = sorted(set(languages))
    draw = np.random.default_rng(seed)
    windows, bounds = cut_windows(pa.array(texts, pa.string()))
    some = np.diff(bounds) > 0
    windows, labels = windows[bounds[:-1][some]], np.searchsorted(names, np.array(languages)[some])
    net = Network(
        names,
        [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    weights = [*net.filters, *net.biases, net.dense, net.bias]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(labels))
        for begin in range(0, len(order), BATCH):
            rows = order[begin : begin + BATCH]
            hidden, where = net.responses(windows[rows])
            error = net.probabilities(hidden)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ net.dense.T) * (hidden > 0)
            slopes = [np.zeros_like(w) for w in net.filters]
            for i, (slope, at) in enumerate(zip(slopes, where)):
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(slope)):
                    np.add.at(slope[k], (np.take_along_axis(windows[rows], at + k, axis=1), np.arange(FILTERS)), own)
            slopes += [*np.split(back.sum(axis=0), len(WIDTHS)), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Network | None:
    """Fit a network on at most ``SAMPLE`` documents with a language; None if there are none.

    Documents are drawn by a hash of their id, and one stretch of each is sent to
    the driver, from a place that the hash picks too.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("lang is not null and text is not null")
    counts = rows.groupBy("lang").count()
    total = counts.count()
    if not total:
        return None
    share = F.lit(SAMPLE / total) / F.col("count")
    # One row for each language; with more languages than the sample has texts, Spark picks the join.
    drawn = rows.join(F.broadcast(counts) if total <= SAMPLE else counts, "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    drawn = drawn.select("lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text")).limit(2 * SAMPLE)
    sample = sorted((r.lang, r.text) for r in drawn.collect())
    return fit([text for _, text in sample], [lang for lang, _ in sample]) if sample else None


def _predictor(net: Network, text_col: str):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text_col, 1 << 18):
                windows, bounds = cut_windows(part.column(text_col))
                scores = np.zeros((part.num_rows, len(net.languages)))
                for begin in range(0, len(windows), 1024):
                    chunk = np.arange(begin, min(begin + 1024, len(windows)))
                    owner = np.searchsorted(bounds, chunk, "right") - 1
                    np.add.at(scores, owner, net.probabilities(net.responses(windows[chunk])[0]))
                scores /= np.maximum(np.diff(bounds), 1)[:, None]
                names = pa.array([net.languages[i] for i in scores.argmax(axis=1)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, names, pa.array(scores.max(axis=1))], names=[*part.schema.names, "lang_pred", "score"])

    return predict


def identify(docs: DataFrame, net: Network | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, replacing any columns of these names.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    without a trained network.  Only the text decides.
    """
    rows = docs.drop("lang_pred", "score")
    if net is None:
        return rows.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    schema = T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = rows.mapInArrow(_predictor(net, text_col), schema)
    return found.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNDETERMINED), "score": F.when(letters, F.col("score")).otherwise(0.0)})


def held_out(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; every fifth is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    test = held_out(5, 0)
    found = identify(docs.select("doc_id", "text"), train(docs.where(~test)))
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score")
