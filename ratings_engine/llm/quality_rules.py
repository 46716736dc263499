"""Quality of documents by weak supervision.

Simple rules each vote that a document is good or bad, or abstain.  Nobody says how
far a rule can be trusted: expectation-maximisation estimates it from how the rules
agree over all documents (the model of Dawid and Skene, 1979), and each document
gets the probability that it is good given all votes.  One odd measure does not
reject a document, as it would if every rule had to pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.llm.arrays import let, words
from ratings_engine.llm.stored import stored

REPEAT = 8
GOOD, ABSTAIN, BAD = 1, 0, -1
ROUNDS = 100


def repeated_words(found: Column) -> Column:
    """How many words lie in a run of ``REPEAT`` words that the text holds more than once."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

        def add(state: Column, at: Column) -> Column:
            total = state["total"] + at + REPEAT - F.greatest(state["end"], at)
            return F.struct((at + REPEAT).alias("end"), total.alias("total"))

        return F.aggregate(places, start, add, lambda state: state["total"])

    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - REPEAT + 1), lambda i: F.xxhash64(F.slice(w, i, REPEAT)))

    hashed = let(found, lambda w: F.when(F.size(w) > REPEAT, runs(w)).otherwise(F.array().cast("array<bigint>")))
    return let(hashed, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at, as counts over the whole text; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
        "n_marks": F.regexp_count(text, F.lit("[!?]")),
        "n_symbol_words": F.size(F.filter("words", lambda w: w.rlike("[#*$%&|<>]"))),
        "n_short_words": F.size(F.filter("words", lambda w: (F.length(w) <= 3) & w.rlike(r"^\p{L}"))),
    }
    return {"words": words(text), "lines": lines} | {name: count.cast("long") for name, count in counts.items()}


def rules() -> dict[str, Column]:
    """The vote of each rule, from the measures."""

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    def low(part: str, whole: str, good: float, bad: float) -> Column:
        return vote(share(part, whole) < good, share(part, whole) > bad)

    length = share("word_chars", "n_words")
    return {
        "long_enough": vote(F.col("n_words") >= 50, F.col("n_words") < 5),
        "few_repeats": low("n_repeat_words", "n_words", 0.05, 0.3),
        "few_symbols": low("n_symbols", "word_chars", 0.005, 0.05),
        "plain_words": low("n_symbol_words", "n_words", 0.02, 0.2),
        "new_lines": low("n_dup_lines", "n_lines", 0.1, 0.3),
        "word_length": vote(length.between(3, 9), (length < 2) | (length > 12)),
        "short_words": vote(share("n_short_words", "n_words") > 0.2, share("n_short_words", "n_words") < 0.08),
        "rich_words": vote(share("n_distinct_words", "n_words") > 0.3, share("n_distinct_words", "n_words") < 0.15),
        "few_capitals": low("n_capitals", "word_chars", 0.15, 0.4),
        "calm": low("n_marks", "n_words", 0.1, 0.3),
    }


def estimate(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Log odds that a document is good, and what each vote of each rule adds to them.

    ``patterns`` counts how often each combination of votes occurs.  The first guess
    is that two votes against a document outweigh the others, as rules vote against few; it
    also fixes what good and bad mean.
    """
    total = sum(n for _, n in patterns)
    belief = [(0.95, 0.5, 0.05)[min(votes.count(BAD), 2)] for votes, _ in patterns]
    prior, weights = 0.0, []
    for _ in range(ROUNDS):
        good = sum(b * n for b, (_, n) in zip(belief, patterns))
        prior = math.log((good + 1) / (total - good + 1))
        weights = []
        for rule in range(len(patterns[0][0]) if patterns else 0):
            seen = {vote: [0.1, 0.1] for vote in (GOOD, ABSTAIN, BAD)}
            for b, (votes, n) in zip(belief, patterns):
                seen[votes[rule]][0] += b * n
                seen[votes[rule]][1] += (1 - b) * n
            weights.append({v: math.log(a / (good + 0.3)) - math.log(b / (total - good + 0.3)) for v, (a, b) in seen.items()})
        odds = [prior + sum(w[v] for w, v in zip(weights, votes)) for votes, _ in patterns]
        updated = [1 / (1 + math.exp(-max(min(x, 500), -500))) for x in odds]
        change = max((abs(a - b) for a, b in zip(belief, updated)), default=0)
        belief = updated
        if change < 1e-6:
            break
    return prior, weights


def rate_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures, each rule's vote and ``quality`` (0 to 1) for every row of ``docs``.

    Null, empty and blank texts have no words, and are rated by that.  Ids may repeat or
    be null, and their type does not matter; other columns are ignored.
    """
    counted = measures(F.col("text"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumns({name: counted.pop(name) for name in ("words", "lines")})
    votes = rules()
    rated = stored(rows.select("id", *(c.alias(n) for n, c in counted.items())).withColumns(votes), "quality_votes")
    # At most 3 ** 10 = 59,049 rows, and far fewer in practice, however many documents there are.
    patterns = [(tuple(r[:-1]), r[-1]) for r in rated.groupBy(*votes).count().collect()]
    prior, weights = estimate(sorted(patterns))
    odds = F.lit(prior)
    for name, weight in zip(votes, weights):
        odds = odds + F.when(F.col(name) == GOOD, weight[GOOD]).when(F.col(name) == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
    return rated.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each document: not too short, not too repetitive, and probably good by all rules."""
    rated = rate_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rated.select("doc_id", *shown, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
