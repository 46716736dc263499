"""Toxicity scores from gradient-boosted trees over a few dense features.

Features of a whole text: how dense insults and threats are, how close insults
stand to words like "you", how much is in capitals or punctuation, and how many
insults are disguised ("1d10t").  The short English list of insults is joined by a
lexicon learned from the labels: words of any language that toxic documents hold
far more often than others.  Stems are learned the same way, for insults that come with
many endings.  Trees are fitted to labelled documents, and an isotonic
regression on labelled documents that the trees have not seen turns their output
into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.llm.language_id import held_out
from ratings_engine.llm.stored import stored
from ratings_engine.llm.words import PLAIN, pieces, text_bytes, word_hashes

INSULTS = (
    "idiot idiots moron morons stupid dumb fool loser losers pathetic worthless disgusting trash garbage scum clown "
    "jerk creep freak coward pig ugly useless imbecile dumbass asshole bastard bitch crap shit fuck fucking damn"
).split()
THREATS = "kill die hate hurt destroy punch beat shoot burn hang".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu te ton ta tes vous votre tú ti usted".split()
#: Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
NEAR = 3
FEATURES = ["insults", "learned", "learned_count", "stems", "stem_count", "threats", "aimed", "disguised", "capitals", "punctuation", "exclamations", "log_words"]
#: At most about this many labels are used for training, drawn by a hash of the document's id.
SAMPLE = 25_000
#: Most of the contexts of a learned word are toxic.  The lexicon keeps so many words with the best evidence.
LEAST_SHARE = 0.5
LEXICON = 500
#: A stem is the beginning of a word, up to so many bytes of UTF-8.
STEM = 6
THRESHOLD = 0.3

UNMASKED = PLAIN.copy()
for sign, letter in DISGUISES.items():
    UNMASKED[ord(sign)] = ord(letter)


def _hashes(words: list[str], symbols: np.ndarray = PLAIN, n_bytes: int | None = None) -> np.ndarray:
    return word_hashes(pa.array(words), symbols, n_bytes)[0]


def features(texts: pa.Array, lexicon: list[str], stems: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; ``stems`` has a word for each learned stem."""
    data, starts = text_bytes(texts)
    words, offsets = word_hashes(texts, PLAIN)
    unmasked, unmasked_offsets = word_hashes(texts, UNMASKED)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[bounds[1:]] - total[bounds[:-1]]

    learned = np.isin(words, _hashes(lexicon))
    stem = per_text(np.isin(word_hashes(texts, PLAIN, STEM)[0], _hashes(stems, n_bytes=STEM)), offsets)
    insult, you = np.isin(words, _hashes(INSULTS)) | learned, np.isin(words, _hashes(SECOND_PERSON))
    close = np.convolve(you, np.ones(2 * NEAR + 1), "same")[: len(you)] > 0 if len(you) > 2 * NEAR else you
    n_words, n_bytes = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(starts), 1)
    insults = per_text(insult, offsets)
    punctuation = (data > 32) & (PLAIN[data] == 0)
    return np.stack(
        [
            insults / n_words,
            per_text(learned, offsets) / n_words,
            np.log1p(per_text(learned, offsets)),
            stem / n_words,
            np.log1p(stem),
            per_text(np.isin(words, _hashes(THREATS)), offsets) / n_words,
            per_text(insult & close, offsets) / n_words,
            np.maximum(per_text(np.isin(unmasked, _hashes([*INSULTS, *lexicon])), unmasked_offsets) - insults, 0) / n_words,
            per_text((data >= 65) & (data <= 90), starts) / n_bytes,
            per_text(punctuation, starts) / n_bytes,
            per_text(data == 33, starts) / n_bytes,
            np.log1p(np.diff(offsets)),
        ],
        axis=1,
    )


def _measure(lexicon: list[str], stems: list[str]):
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                values = features(part.column("text"), lexicon, stems)
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, values.T)], names=["id", *FEATURES])

    return measured


def learned_lexicon(texts: DataFrame, n_bytes: int | None = None) -> list[str]:
    """Words that stand out in toxic texts, from rows ``(text, label)``.

    With ``n_bytes``, words that begin with the same bytes count as one, and the first
    of them in order stands for all.

    A word counts once for each word that follows it, so that copies of one toxic
    text do not make all of its words look toxic.  The evidence of a word is the
    log likelihood ratio of its own share of toxic contexts against the overall one; it
    must outweigh the number of words that could have reached it by chance.
    """
    folded = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = texts.select("label", F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+").alias("w")).where("size(w) > 0")
    pairs = words.select("label", F.explode(F.arrays_zip(F.col("w").alias("word"), F.slice("w", 2, F.size("w")).alias("next"))).alias("p"))
    unit = F.encode("word", "UTF-8") if n_bytes is None else F.substring(F.encode("word", "UTF-8"), 1, n_bytes)
    pairs = pairs.select("label", "p.*").where("word != ''").groupBy(unit.alias("unit"), "next")
    pairs = pairs.agg(F.min("word").alias("word"), F.max("label").alias("toxic"), F.min("label").alias("low"))
    counts = stored(pairs.groupBy("unit").agg(F.min("word").alias("word"), F.sum("toxic").alias("bad"), F.sum(1 - F.col("low")).alias("good")), "word_contexts")
    size, bad, good = counts.agg(F.count("word"), F.sum("bad"), F.sum("good")).first()
    if not bad or not good:
        return []
    usual, share = bad / (bad + good), F.col("bad") / (F.col("bad") + F.col("good"))
    against = F.when(F.col("good") > 0, F.col("good") * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    found = counts.where((share > LEAST_SHARE) & (share > usual)).select("word", (F.col("bad") * F.log(share / usual) + against).alias("evidence"))
    return [r.word for r in found.where(F.col("evidence") > math.log(size)).orderBy(F.desc("evidence"), "word").limit(LEXICON).collect()]


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, predicted)`` for every row of ``docs``, learned from ``labels`` (id, toxic).

    ``score`` is a probability; ``predicted`` is 1 from 0.3.  Empty and null texts are
    scored like any other, by features that are all 0.  Labels that are null, or
    of unknown documents, are ignored; a document with several labels counts with each.
    If all labels agree, or there are none, every score is the share of toxic labels.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("double").alias("label")).where("label in (0, 1) and id is not null")
    n = known.count()
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / max(n, 1))
    labelled = rows.join(F.broadcast(sample), "id")
    n, toxic = labelled.agg(F.count("label"), F.sum("label")).first()
    if not n or toxic in (0, n):
        return _result(rows.withColumn("score", F.lit(float(toxic or 0) / max(n, 1))), id_col)

    lexicon, stems = learned_lexicon(labelled), learned_lexicon(labelled, STEM)
    measured = stored(rows.mapInArrow(_measure(lexicon, stems), f"id {kind}, " + ", ".join(f"{f} double" for f in FEATURES)), "toxicity_features")
    calibrates = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0
    known = stored(measured.join(F.broadcast(sample), "id").withColumn("calibrates", calibrates), "toxicity_sample")
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(vector.transform(known.where("not calibrates")))

    def output(table: DataFrame) -> DataFrame:
        found = trees.transform(vector.transform(table))
        return found.withColumn("output", vector_to_array("probability")[1]).drop("features", "prediction", "rawPrediction", "probability")

    held = known.where("calibrates")
    steps = IsotonicRegression(featuresCol="output", predictionCol="score").fit(output(held if held.take(1) else known))
    return _result(steps.transform(output(measured)), id_col)


def _result(scored: DataFrame, id_col: str) -> DataFrame:
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return scored.select(F.col("id").alias(id_col), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; every fourth is held out from training."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    test = held_out(4, 2)
    scored = score_toxicity(docs, labels.where(~test))
    return scored.select("doc_id", test.alias("held_out"), "score", "predicted")
