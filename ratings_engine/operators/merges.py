"""Keyed merges: the current catalogue listing per ISBN and the current rating per reader and edition.

Both merges are one ``groupBy`` on the key with order-independent
aggregates (``max`` or ``min`` over a struct key, ``sum`` of counts), so the
result does not depend on batch boundaries or arrival order, and applying
the same rows to a table built from them again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.functions.columns import canonical_isbn, present
from ratings_engine.functions.text import normal_title
from ratings_engine.sources.tables import rating_reason

LISTING_FIELDS = [
    "title",
    "author",
    "year_of_publication",
    "publisher",
    "image_url_s",
    "image_url_m",
    "image_url_l",
]
CATALOGUE_COLUMNS = ["isbn", *LISTING_FIELDS, "source"]


def initial_catalogue(books: DataFrame) -> DataFrame:
    """Catalogue rows as candidates for the merge; they carry no delivery position."""
    return books.select(
        "isbn",
        *LISTING_FIELDS,
        F.lit("books").alias("source"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
    )


def feed_candidates(parsed_feed: DataFrame) -> DataFrame:
    """Parsed delivery lines as merge candidates, with their delivery position."""
    return parsed_feed.select(
        "isbn",
        "title",
        "author",
        F.col("year_text").alias("year_of_publication"),
        "publisher",
        "image_url_s",
        "image_url_m",
        "image_url_l",
        F.lit("feed").alias("source"),
        "file_name",
        "line_no",
    )


FEED_ROW_FIELDS = ["file_name", "line_no", "isbn", "title", "author", "year_text", "publisher", "image_url_s", "image_url_m", "image_url_l"]


def latest_delivery(parsed_feed: DataFrame) -> DataFrame:
    """Per ISBN, the parsed delivery line with the greatest (file_name, line_no), as ``_w``.

    Associative, so it also runs as a streaming aggregation; the winners feed
    :func:`merge_catalogue` like any parsed lines.
    """
    return parsed_feed.groupBy("isbn").agg(F.max(F.struct(*[F.col(c) for c in FEED_ROW_FIELDS])).alias("_w"))


def delivery_rows(winners: DataFrame) -> DataFrame:
    """:func:`latest_delivery` output back as parsed delivery lines."""
    return winners.select(*[F.col(f"_w.{c}").alias(c) for c in FEED_ROW_FIELDS])


def merge_catalogue(current: DataFrame, parsed_feed: DataFrame) -> DataFrame:
    """One listing per ISBN: the delivered line with the greatest (file_name, line_no) wins.

    An ISBN without deliveries keeps its catalogue listing that is least by
    its fields in order, NULLs last.  Stored rows keep their delivery position
    so a later merge of an older file cannot overturn a newer one.
    """
    rows = current.unionByName(feed_candidates(parsed_feed))
    payload = [F.col(c) for c in LISTING_FIELDS]
    delivered = F.col("file_name").isNotNull()
    feed_key = F.struct(F.col("file_name"), F.col("line_no"), *payload)
    books_key = F.struct(*[x for c in LISTING_FIELDS for x in (F.col(c).isNull(), F.col(c))])
    merged = rows.groupBy("isbn").agg(
        F.max(F.when(delivered, feed_key)).alias("_f"),
        F.min(F.when(~delivered, F.struct(books_key.alias("k"), F.struct(*payload).alias("v")))).alias("_b"),
    )
    chosen = {
        c: F.when(F.col("_f").isNotNull(), F.col(f"_f.{c}")).otherwise(F.col(f"_b.v.{c}")) for c in LISTING_FIELDS
    }
    return merged.select(
        "isbn",
        *[chosen[c].alias(c) for c in LISTING_FIELDS],
        F.when(F.col("_f").isNotNull(), F.lit("feed")).otherwise(F.lit("books")).alias("source"),
        F.col("_f.file_name").alias("file_name"),
        F.col("_f.line_no").alias("line_no"),
    )


LATEST_COLUMNS = ["user_id", "isbn", "rating", "rated_at", "ingested_at", "n_rows"]


def _latest_key() -> F.Column:
    """Struct ordering rows of one pair: rated_at (NULL lowest), ingested_at, rating (NULL and NaN lowest)."""
    ok = present(F.col("rating"))
    return F.struct(
        F.col("rated_at").isNotNull().alias("k1"),
        F.col("rated_at").alias("k2"),
        F.col("ingested_at").alias("k3"),
        ok.alias("k4"),
        F.when(ok, F.col("rating")).alias("k5"),
        F.col("rating").alias("rating"),
        F.col("rated_at").alias("rated_at"),
        F.col("ingested_at").alias("ingested_at"),
    )


def latest_aggregate(rows: DataFrame) -> DataFrame:
    """Per (user_id, isbn): the greatest row by :func:`_latest_key` in ``_m`` and ``n_rows``.

    Input rows are raw rating rows, or rows already reduced with ``n_rows``.
    The aggregates are associative, so the same function merges a table with
    new rows and serves as a streaming aggregation.
    """
    if "n_rows" not in rows.columns:
        rows = rows.withColumn("n_rows", F.lit(1).cast("bigint"))
    return rows.groupBy("user_id", "isbn").agg(
        F.max(_latest_key()).alias("_m"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )


def latest_columns(aggregated: DataFrame) -> DataFrame:
    """Project :func:`latest_aggregate` output to the current-rating table's columns."""
    return aggregated.select(
        "user_id",
        "isbn",
        F.col("_m.rating").alias("rating"),
        F.col("_m.rated_at").alias("rated_at"),
        F.col("_m.ingested_at").alias("ingested_at"),
        "n_rows",
    )


def reduce_latest(rows: DataFrame) -> DataFrame:
    """Rating rows (raw, or already reduced with ``n_rows``) reduced to one current row per pair."""
    return latest_columns(latest_aggregate(rows))


def merge_latest(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Upsert new rating rows into a current-rating table: newer rows replace, older ones only count."""
    reduced = reduce_latest(new_rows.select("user_id", "isbn", "rating", "rated_at", "ingested_at"))
    if current is None:
        return reduced
    return reduce_latest(current.select(*LATEST_COLUMNS).unionByName(reduced))


def merged_isbn(isbn: Column) -> Column:
    """The canonical form of an ISBN, or the text itself when it is not a valid ISBN in any spelling."""
    return F.coalesce(canonical_isbn(isbn), isbn)


def merged_book_ratings(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """``(norm_title, user_id, rating, rated_at, n_rows)``: one current explicit rating per reader and book.

    Two keys are merged at once: spellings of an ISBN become one edition, and spellings of a
    title one book with all its editions.  The newest rating counts, by ``rated_at``, then
    arrival, then value; ``n_rows`` is the number of distinct rating rows behind it.
    Ratings are merged per edition before they meet the catalogue, so a much-rated edition
    is joined as one row per reader.
    """
    titled = books.where("title is not null").select("isbn", "title").distinct()
    names = titled.select("title").distinct().withColumn("norm_title", normal_title(F.col("title")))
    listed = titled.join(names, "title").select(merged_isbn(F.col("isbn")).alias("book"), "norm_title").distinct()
    newest = F.struct("rated_at", "ingested_at", "rating")
    valid = ratings.where(rating_reason(F.col("rating")).isNull() & (F.col("rating") > 0)).distinct()
    per_edition = valid.groupBy("user_id", merged_isbn(F.col("isbn")).alias("book")).agg(F.max(newest).alias("newest"), F.count(F.lit(1)).alias("n"))
    merged = per_edition.join(listed, "book").groupBy("norm_title", "user_id").agg(F.max("newest").alias("newest"), F.sum("n").alias("n_rows"))
    return merged.select("norm_title", "user_id", F.col("newest.rating").cast("int").alias("rating"), "newest.rated_at", "n_rows")
