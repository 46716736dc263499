"""Completions for a search box: what a typed text can grow into, among the titles that can be answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.functions.text import normal_title


def typed_texts(titles: DataFrame) -> DataFrame:
    """``titles`` once for each text ``typed`` that a visitor may have typed of ``norm_title``.

    Such a text starts with one of the title's words and ends anywhere but after a space.
    Where it occurs several times, only the first occurrence counts.
    """
    words = F.split("norm_title", " ")
    tails = F.transform(F.sequence(F.lit(1), F.size(words)), lambda i: F.array_join(F.slice(words, i, F.size(words)), " "))
    tailed = titles.select("*", F.explode(tails).alias("_tail"))
    ends = tailed.select("*", F.explode(F.sequence(F.lit(1), F.length("_tail"))).alias("_length"))
    typed = ends.withColumn("typed", F.substring("_tail", F.lit(1), F.col("_length"))).where(~F.col("typed").endswith(" "))
    start = F.length("norm_title") - F.length("_tail") + F.lit(1)
    first = F.position(F.concat(F.lit(" "), "typed"), F.concat(F.lit(" "), "norm_title"))
    return typed.where(first == start).drop("_tail", "_length")


def title_completions(popular: DataFrame, n: int = 10) -> DataFrame:
    """``(typed, rank, title, n_ratings)``: the ``n`` most-rated titles for every text that fits any.

    Titles that differ only in letter case, white space or Unicode form are offered once, as
    the most-rated of them.  A short text fits a large part of all titles, so each
    task ranks what it has and sends on no more than ``n`` titles for a text.
    """
    order = F.struct((-F.col("n_ratings")).alias("fewer"), "title")
    offered = popular.withColumn("norm_title", normal_title(F.col("title"))).where("norm_title != ''")
    offered = offered.groupBy("norm_title").agg(F.min(order).alias("best"))
    offered = offered.select("norm_title", "best.title", (-F.col("best.fewer")).alias("n_ratings"))
    by_rating = Window.partitionBy("typed").orderBy(F.col("n_ratings").desc(), "title")
    ranked = typed_texts(offered).withColumn("rank", F.row_number().over(by_rating).cast("bigint"))
    return ranked.where(F.col("rank") <= F.lit(n)).select("typed", "rank", "title", "n_ratings")
