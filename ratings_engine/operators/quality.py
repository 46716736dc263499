"""Data-quality reports over the input tables: shapes, missing values, repeats, keys and ISBNs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_engine.functions.columns import canonical_isbn, explicit, isbn_valid, parse_year
from ratings_engine.functions.text import normal_title

FLOATING = (T.FloatType, T.DoubleType)


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: table shape, Spark SQL type and number of missing values.

    Missing is NULL, or NaN for floating-point columns; all counts come from
    one aggregation pass over the table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, FLOATING) else c.isNull()
        aggs.append(F.count(F.when(missing, F.lit(1))).alias(f"_m{i}"))
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_m{i}").alias("n_missing"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggs).select(
        F.lit(name).alias("table_name"),
        F.col("_n_rows").alias("n_rows"),
        F.lit(len(fields)).cast("int").alias("n_columns"),
        F.explode(F.array(*rows)).alias("c"),
    ).select("table_name", "c.column_name", "n_rows", "n_columns", "c.data_type", "c.n_missing")


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows, n_columns)`` for each table."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
        )
        out = one if out is None else out.unionByName(one)
    return out


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        one = column_profile(name, df)
        out = one if out is None else out.unionByName(one)
    return out


def repeats(name: str, df: DataFrame) -> DataFrame:
    """Repeated rows and keys of one table (key = first column).

    Rows are first counted per distinct row (NULL equal to NULL, NaN to NaN),
    then per key, so every step is a partial aggregation.
    """
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count(F.col(key)).alias("n_distinct_keys"),
        F.count(F.when((F.col("_distinct") >= 2) & F.col(key).isNotNull(), F.lit(1))).alias("n_conflicting_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeat_rows"),
        "n_distinct_keys",
        "n_conflicting_keys",
    )


def repeated_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        one = repeats(name, df)
        out = one if out is None else out.unionByName(one)
    return out


def isbn_check(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every distinct ISBN string of the catalogue or the ratings, validated and canonicalised."""
    listed = books.select("isbn").distinct().withColumn("in_books", F.lit(True))
    used = ratings.groupBy("isbn").agg(F.count(F.lit(1)).alias("n_rating_rows"))
    return listed.join(used, "isbn", "full_outer").select(
        "isbn",
        isbn_valid(F.col("isbn")).alias("is_valid"),
        canonical_isbn(F.col("isbn")).alias("canonical"),
        F.coalesce(F.col("in_books"), F.lit(False)).alias("in_books"),
        F.coalesce(F.col("n_rating_rows"), F.lit(0)).cast("bigint").alias("n_rating_rows"),
    )


def orphan_ratings(ratings: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    """Rating rows pointing to an unknown edition or an unknown reader.

    Known keys and ratings are matched by grouping them together, which reduces
    the hot edition or reader to one row in each task before anything is shuffled.
    An anti-join doesn't do: the optimizer moves it below the grouping, where it
    shuffles and sorts every rating.
    """
    flag = F.when(explicit(F.col("rating")), F.lit(1)).otherwise(F.lit(0))

    def orphans(key: str, known: DataFrame, reason: str) -> DataFrame:
        rated = ratings.select(key, F.lit(1).alias("n"), flag.alias("e"), F.lit(False).alias("known"))
        listed = known.where(F.col(key).isNotNull()).select(key, F.lit(0).alias("n"), F.lit(0).alias("e"), F.lit(True).alias("known"))
        per_key = rated.unionByName(listed).groupBy(key).agg(F.sum("n").alias("n"), F.sum("e").alias("e"), F.max("known").alias("known"))
        return per_key.where(~F.col("known")).agg(
            F.lit(reason).alias("reason"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("n_explicit"),
            F.count(F.col(key)).alias("n_distinct"),
        )

    return orphans("isbn", books, "unknown_book").unionByName(orphans("user_id", users, "unknown_user"))


def title_editions(books: DataFrame) -> DataFrame:
    """Titles listed under at least two distinct ISBNs."""
    year = parse_year(F.col("year_of_publication"))
    positive = F.when(year > F.lit(0), year)
    return (
        books.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.count_distinct("isbn").alias("n_isbns"),
            F.count_distinct("author").alias("n_authors"),
            F.min(positive).alias("min_year"),
            F.max(positive).alias("max_year"),
        )
        .where(F.col("n_isbns") >= F.lit(2))
    )


def title_variants(books: DataFrame) -> DataFrame:
    """Titles that only differ in case, white space or Unicode form, grouped by their normal key."""
    pairs = books.where(F.col("title").isNotNull()).select("title", "isbn").distinct()
    keyed = pairs.withColumn("norm_title", normal_title(F.col("title")))
    return (
        keyed.groupBy("norm_title")
        .agg(
            F.count_distinct("title").alias("n_variants"),
            F.count_distinct("isbn").alias("n_isbns"),
            F.array_sort(F.collect_set("title")).alias("variants"),
        )
        .where(F.col("n_variants") >= F.lit(2))
    )


def reader_activity(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per reader in the ratings: volume, explicit volume and mean, editions and active period."""
    is_explicit = explicit(F.col("rating"))
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_explicit, F.lit(1))).alias("n_explicit"),
        F.avg(F.when(is_explicit, F.col("rating"))).alias("avg_explicit"),
        F.count_distinct("isbn").alias("n_isbns"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    known = users.select("user_id", F.lit(True).alias("_known"))
    return per_user.join(known, "user_id", "left").select(
        "user_id",
        "n_rows",
        "n_explicit",
        "avg_explicit",
        "n_isbns",
        "first_rated_at",
        "last_rated_at",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_user"),
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value (NULL one value, every NaN one value) and their share."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    total = ratings.count()
    return counts.select("rating", "n_rows", (F.col("n_rows") / F.lit(float(total))).alias("share"))


def preview_rows(books: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` catalogue rows in a repeatable total order (ISBN first, NULLs last)."""
    order = [F.col(c).asc_nulls_last() for c in books.columns]
    top = books.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("row_number"), *books.columns)
