"""Declared schemas and readers for the five input tables.

Every reader passes an explicit schema, so Parquet binds columns by name and
Catalyst can prune unused columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_engine.functions.columns import isbn_valid, parse_year

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()

BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("isbn", S),
        T.StructField("title", S),
        T.StructField("author", S),
        T.StructField("year_of_publication", S),
        T.StructField("publisher", S),
        T.StructField("image_url_s", S),
        T.StructField("image_url_m", S),
        T.StructField("image_url_l", S),
    ]
)
BOOK_TEXT_COLUMNS = [f.name for f in BOOKS_SCHEMA.fields]

USERS_SCHEMA = T.StructType(
    [T.StructField("user_id", L), T.StructField("location", S), T.StructField("age", D)]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", L),
        T.StructField("isbn", S),
        T.StructField("rating", D),
        T.StructField("rated_at", TS),
        T.StructField("ingested_at", TS),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("title", S),
        T.StructField("user_id", L),
        T.StructField("requested_at", TS),
    ]
)

FEED_SCHEMA = T.StructType(
    [T.StructField("file_name", S), T.StructField("line_no", L), T.StructField("line", S)]
)

SCHEMAS = {
    "books": BOOKS_SCHEMA,
    "users": USERS_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "lookup_requests": REQUESTS_SCHEMA,
    "catalogue_feed": FEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (columns selected by name)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "books")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def catalogue_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalogue_feed")


def typed_books(books_df: DataFrame) -> DataFrame:
    """Distinct catalogue listings, text verbatim, with a parsed year and an ISBN check."""
    return books_df.distinct().select(
        "isbn",
        isbn_valid(F.col("isbn")).alias("isbn_valid"),
        "title",
        "author",
        parse_year(F.col("year_of_publication")).alias("pub_year"),
        "publisher",
        "image_url_s",
        "image_url_m",
        "image_url_l",
    )


def typed_users(users_df: DataFrame) -> DataFrame:
    """Readers with NaN ages read as missing; every other age kept as delivered."""
    return users_df.select(
        "user_id", "location", F.when(~F.isnan("age"), F.col("age")).alias("age")
    )


def rating_reason(rating: F.Column) -> F.Column:
    """Why a rating value is invalid, or NULL when it is one of the integers 0 to 10."""
    return (
        F.when(rating.isNull(), F.lit("null_rating"))
        .when(F.isnan(rating), F.lit("nan_rating"))
        .when(rating < F.lit(0.0), F.lit("negative_rating"))
        .when(rating > F.lit(10.0), F.lit("above_range"))
        .when(rating != F.floor(rating), F.lit("fractional_rating"))
    )


def typed_ratings(ratings_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rating events into (valid distinct rows with an INT rating, quarantined rows with a reason).

    A valid rating is one of the integers 0 to 10.  Exact repeats are dropped;
    re-ratings of a pair with other values or times are kept.
    """
    reasoned = ratings_df.withColumn("reason", rating_reason(F.col("rating")))
    valid = (
        reasoned.where(F.col("reason").isNull())
        .drop("reason")
        .distinct()
        .select("user_id", "isbn", F.col("rating").cast("int").alias("rating"), "rated_at", "ingested_at")
    )
    quarantine = reasoned.where(F.col("reason").isNotNull())
    return valid, quarantine
