"""Answering batches of "more like this" requests against the neighbour table.

A request is a hit when its title equals a popular title exactly; it is then
its own seed.  Every other request (unknown, unpopular, case or space
variant, empty, NULL) falls back to the popular title at position
``request_id mod P`` in ascending title order, which is repeatable across
retries and spreads misses evenly over the popular titles.  Answers join the
seed's neighbour rows and one representative edition per neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.functions.columns import parse_year
from ratings_engine.operators.prepare import explicit_ratings
from ratings_engine.sources import store

FALLBACK_MESSAGE = "Title not found; recommendations based on '%s'"

LISTING_FIELDS = ["isbn", "title", "author", "year_of_publication", "publisher", "image_url_l"]
RECOMMENDATION_FIELDS = ["rank", "title", "author", "pub_year", "publisher", "image_url", "distance"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (redelivered requests are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def title_details(ratings: DataFrame, books: DataFrame, popular: DataFrame) -> DataFrame:
    """One edition per popular title: the least ISBN among editions with an explicit rating.

    Ties on ISBN are broken by author, year, publisher and cover URL, NULLs
    last; every field comes from the one chosen listing.
    """
    rated = explicit_ratings(ratings).select("isbn").distinct()
    listings = books.join(rated, "isbn", "left_semi").join(popular.select("title"), "title", "left_semi")
    key = F.struct(
        F.col("isbn"),
        F.col("author").isNull(),
        F.col("author"),
        F.col("year_of_publication").isNull(),
        F.col("year_of_publication"),
        F.col("publisher").isNull(),
        F.col("publisher"),
        F.col("image_url_l").isNull(),
        F.col("image_url_l"),
    )
    best = listings.groupBy("title").agg(F.min(key).alias("m"))
    return best.select(
        "title",
        F.col("m.isbn").alias("isbn"),
        F.col("m.author").alias("author"),
        parse_year(F.col("m.year_of_publication")).alias("pub_year"),
        F.col("m.publisher").alias("publisher"),
        F.col("m.image_url_l").alias("image_url"),
    )


def match_requests(requests: DataFrame, popular: DataFrame) -> DataFrame:
    """Each distinct request with ``in_matrix``: its title is exactly a popular title."""
    flags = popular.select("title", F.lit(True).alias("_hit"))
    return (
        distinct_requests(requests)
        .join(flags, "title", "left")
        .select("request_id", "title", F.coalesce(F.col("_hit"), F.lit(False)).alias("in_matrix"))
    )


def ordered_positions(values: DataFrame, column: str, num_partitions: int | None = None) -> DataFrame:
    """0-based position of each distinct value in ascending order, computed without one global task.

    Values are range-partitioned, numbered inside each range, and shifted by
    the sizes of the ranges before them (one small row per range).  The ranges
    are stored once: they are sampled, so partitioning again could cut them elsewhere.
    """
    spark = values.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        values.select(column)
        .distinct()
        .repartitionByRange(n, column)
        .withColumn("_pid", F.spark_partition_id())
    )
    ranged = store.store_and_reload(spark, ranged, f"{store.work_root(spark)}/value_ranges")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(column)) - F.lit(1))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_pid", "inner").select(
        column, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint").alias("position")
    )


def seed_requests(requests: DataFrame, popular: DataFrame) -> DataFrame:
    """Each distinct request with its seed title and whether it fell back.

    One pass: requests left-join the popular titles (a hit keeps its title),
    misses get ``pmod(request_id, P)`` and left-join the numbered titles on
    that position.  The number of popular titles ``P`` is one scalar read to
    the driver.  The same plan runs on a stream of requests, with a single
    deduplication state.
    """
    reqs = distinct_requests(requests).select("request_id", "title")
    titles = popular.select("title")
    flags = titles.select("title", F.lit(True).alias("_hit"))
    n_popular = titles.count()
    flagged = reqs.join(flags, "title", "left")
    if n_popular == 0:
        return flagged.where(F.col("_hit")).select(
            "request_id", "title", F.col("title").alias("seed_title"), F.lit(False).alias("is_fallback")
        )
    numbered = ordered_positions(titles, "title").select(F.col("title").alias("_fallback"), "position")
    positioned = flagged.withColumn(
        "position", F.when(F.col("_hit").isNull(), F.pmod(F.col("request_id"), F.lit(n_popular)))
    )
    return positioned.join(numbered, "position", "left").select(
        "request_id",
        "title",
        F.when(F.col("_hit"), F.col("title")).otherwise(F.col("_fallback")).alias("seed_title"),
        F.col("_hit").isNull().alias("is_fallback"),
    )


def answer_requests(seeded: DataFrame, neighbours: DataFrame, details: DataFrame) -> DataFrame:
    """One row per (request, neighbour of its seed) with the neighbour's details."""
    nb = neighbours.select(F.col("title").alias("seed_title"), "rank", F.col("neighbour").alias("title"), "distance")
    return (
        seeded.select("request_id", "seed_title", "is_fallback")
        .join(nb, "seed_title", "inner")
        .join(details.drop("isbn"), "title", "left")
        .select(
            "request_id",
            "seed_title",
            "is_fallback",
            F.col("rank").cast("bigint").alias("rank"),
            "title",
            "author",
            "pub_year",
            "publisher",
            "image_url",
            "distance",
        )
    )


def recommendation_records(requests: DataFrame, answers: DataFrame, popular: DataFrame) -> DataFrame:
    """One record per distinct request: an ordered list of recommendations and a fallback message.

    Lists are bounded by k per request, so ``collect_list`` never gathers an
    unbounded group.
    """
    rec = F.struct(*[F.col(c) for c in RECOMMENDATION_FIELDS])
    grouped = answers.groupBy("request_id").agg(
        F.first("is_fallback").alias("_fb"),
        F.first("seed_title").alias("seed_title"),
        F.array_sort(F.collect_list(rec)).alias("recommendations"),
    )
    flags = popular.select("title", F.lit(True).alias("_hit"))
    reqs = distinct_requests(requests).select("request_id", "title").join(flags, "title", "left")
    empty = F.array().cast(grouped.schema["recommendations"].dataType)
    out = reqs.join(grouped, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("_fb"), F.col("_hit").isNull()).alias("is_fallback"),
        "seed_title",
        F.coalesce(F.col("recommendations"), empty).alias("recommendations"),
    )
    message = F.when(
        F.col("is_fallback") & F.col("seed_title").isNotNull(),
        F.format_string(FALLBACK_MESSAGE, F.col("seed_title")),
    )
    return out.select("request_id", "is_fallback", "seed_title", message.alias("message"), "recommendations")


def sample_title(popular: DataFrame, seed: int) -> DataFrame:
    """One popular title chosen by hashing the seed with each title (uniform over seeds, repeatable)."""
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("title")))
    return popular.select("title").orderBy(key, F.col("title")).limit(1)


def editions_of(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Every distinct listing whose title is exactly one that requests ask for."""
    wanted = requests.where(F.col("title").isNotNull()).select("title").distinct()
    return (
        books.distinct()
        .join(wanted, "title", "left_semi")
        .select("isbn", "title", "author", "year_of_publication", "publisher", "image_url_l")
    )


def attribute_recommendations(requests: DataFrame, books: DataFrame, neighbours: DataFrame) -> DataFrame:
    """For each distinct request of a catalogue title, every listing of its attribute neighbours."""
    reqs = distinct_requests(requests).select("request_id", "title")
    nb = neighbours.select("title", "rank", F.col("neighbour"), "distance")
    listings = books.where(F.col("title").isNotNull()).distinct()
    needed = listings.join(nb.select(F.col("neighbour").alias("title")).distinct(), "title", "left_semi")
    return (
        reqs.join(nb, "title", "inner")
        .join(needed.withColumnRenamed("title", "neighbour"), "neighbour", "inner")
        .select(
            "request_id",
            "rank",
            "distance",
            "isbn",
            F.col("neighbour").alias("title"),
            "author",
            "year_of_publication",
            "publisher",
            "image_url_l",
        )
    )
