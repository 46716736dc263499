"""Suggestions for mistyped titles: the popular title within a few edits of what was typed.

Comparing every typed text with every title would take their product.  Instead each
title is cut into ``max_edits + 1`` segments.  Edits can touch at most
``max_edits`` of them, so a text within that distance holds at least one segment
unchanged, moved by no more than the edits before and after it (Li et al.,
"Pass-Join", 2011).  Titles are entered under their few segments, texts
look up the places where a segment can lie, and only pairs that meet there are compared.
Texts of any length need the same small number of look-ups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.functions.text import normal_title

MAX_EDITS = 2


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Where segment ``i`` of a text of that length starts (from 0), and its length."""
    start, end = (F.floor(length * F.lit(j) / F.lit(parts)).cast("int") for j in (i, i + 1))
    return start, end - start


def title_segments(text: Column, max_edits: int) -> Column:
    """Keys under which a text is entered: its segments, each with its number and the text's length."""
    length = F.length(text)
    keys = []
    for i in range(max_edits + 1):
        start, size = _segment(length, i, max_edits + 1)
        keys.append(F.xxhash64(length, F.lit(i), F.substring(text, start + 1, size)))
    return F.array(*keys)


def possible_segments(text: Column, max_edits: int) -> Column:
    """Keys of all segments that a text within ``max_edits`` may share with this one."""
    keys = []
    for longer in range(-max_edits, max_edits + 1):
        length = F.length(text) - F.lit(longer)
        for i in range(max_edits + 1):
            start, size = _segment(length, i, max_edits + 1)
            # Edits before the segment move it by at most i places, those after it leave the rest.
            low, high = max(-i, longer - (max_edits - i)), min(i, longer + (max_edits - i))
            for moved in range(low, high + 1):
                at = start + F.lit(moved)
                fits = (length >= 0) & (at >= 0) & (at + size <= F.length(text))
                keys.append(F.when(fits, F.xxhash64(length, F.lit(i), F.substring(text, at + 1, size))))
    return F.array_compact(F.array_distinct(F.array(*keys)))


def within_edits(texts: DataFrame, titles: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``texts`` joined to ``titles`` where ``text`` and ``norm_title`` are at most ``max_edits`` apart, with ``edits``.

    Edits are insertions, deletions and replacements of single code points.  A pair
    can appear more than once.
    """
    entered = titles.withColumn("_key", F.explode(title_segments(F.col("norm_title"), max_edits)))
    asked = texts.withColumn("_key", F.explode(possible_segments(F.col("text"), max_edits)))
    met = asked.join(entered, "_key").drop("_key")
    return met.withColumn("edits", F.levenshtein("text", "norm_title", max_edits)).where("edits >= 0")


def title_suggestions(requests: DataFrame, popular: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``(title, suggestion, edits, n_requests)`` for requested texts that are no popular title but close to one.

    Letter case, white space and Unicode forms don't count as edits.  The suggestion is the
    popular title with the fewest edits, then with the most ratings, then the
    first by name.  Texts that are blank or further from all titles get no row.
    """
    asked = requests.where("title is not null").select("request_id", "title").distinct()
    missed = asked.groupBy("title").agg(F.count(F.lit(1)).alias("n_requests")).join(popular.select("title"), "title", "left_anti")
    missed = missed.withColumn("text", normal_title(F.col("title"))).where("text != ''")
    order = F.struct((-F.col("n_ratings")).alias("fewer"), F.col("title").alias("suggestion"))
    titles = popular.withColumn("norm_title", normal_title(F.col("title"))).groupBy("norm_title").agg(F.min(order).alias("best"))
    close = within_edits(missed.select("text").distinct(), titles, max_edits)
    chosen = close.groupBy("text").agg(F.min(F.struct("edits", "best.fewer", "best.suggestion")).alias("best"))
    return missed.join(chosen, "text").select("title", "best.suggestion", F.col("best.edits").cast("bigint").alias("edits"), "n_requests")
