"""Recommendations for readers, from the neighbours of the titles that they rated, and how they are taken up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.operators.prepare import title_pairs
from ratings_engine.operators.recommend import distinct_requests

PLACES = 6


def known_titles(ratings: DataFrame, books: DataFrame, titles: DataFrame) -> DataFrame:
    """``(user_id, title)``: which of ``titles`` each reader has rated at all, implicit zeros and missing values included."""
    listed = title_pairs(books, keep_null_titles=False).join(titles.select("title"), "title", "left_semi")
    return ratings.select("user_id", "isbn").distinct().join(listed, "isbn").select("user_id", "title").distinct()


def reader_recommendations(cells: DataFrame, neighbours: DataFrame, known: DataFrame, n: int = 5) -> DataFrame:
    """``(user_id, rank, title, score)``: the ``n`` best-scored titles that each reader doesn't know yet.

    A title scores the reader's rating of each title that has it among its neighbours,
    times their cosine similarity.  Scores are summed per reader and title, so a
    reader with very many ratings is spread over tasks, and each task sends on no
    more than ``n`` titles of a reader to be ranked.
    """
    near = neighbours.select("title", "neighbour", (F.lit(1.0) - F.col("distance")).alias("similarity"))
    scored = cells.join(near, "title").groupBy("user_id", F.col("neighbour").alias("title")).agg(F.sum(F.col("value") * F.col("similarity")).alias("score"))
    new = scored.join(known, ["user_id", "title"], "left_anti").withColumn("score", F.round("score", PLACES)).where("score > 0")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "title")
    ranked = new.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= F.lit(n))
    return ranked.select("user_id", "rank", "title", "score")


def recommendation_uptake(requests: DataFrame, answers: DataFrame, ratings: DataFrame, books: DataFrame) -> DataFrame:
    """``(is_fallback, rank, n_shown, n_known, n_taken)`` over the titles shown to readers who are signed in.

    A reader knows a title that they had rated by the time of the request, and takes up one
    that they rate later.  Only the first rating decides between the two, so the ratings
    are reduced to one time per reader and title, in one pass.
    """
    asked = distinct_requests(requests).where("user_id is not null").select("request_id", "user_id", "requested_at")
    shown = answers.select("request_id", "is_fallback", "rank", "title").join(asked, "request_id")
    listed = title_pairs(books, keep_null_titles=False).join(answers.select("title").distinct(), "title", "left_semi")
    dated = ratings.where("rated_at is not null").join(asked.select("user_id").distinct(), "user_id", "left_semi")
    per_edition = dated.groupBy("user_id", "isbn").agg(F.min("rated_at").alias("first"))
    rated = per_edition.join(listed, "isbn").groupBy("user_id", "title").agg(F.min("first").alias("first"))
    return (
        shown.join(rated, ["user_id", "title"], "left")
        .groupBy("is_fallback", "rank")
        .agg(
            F.count(F.lit(1)).alias("n_shown"),
            F.count(F.when(F.col("first") <= F.col("requested_at"), 1)).alias("n_known"),
            F.count(F.when(F.col("first") > F.col("requested_at"), 1)).alias("n_taken"),
        )
    )
