"""Catalogue delivery files: raw CSV lines parsed into typed listings, broken lines quarantined.

Each line is matched against one anchored Java regular expression for eight
comma-separated fields.  A field is either quoted (``"..."`` with doubled
quotes inside, commas literal) or unquoted (no comma, no quote).  A line that
does not match (empty, too few or too many fields, an open quote, a quote
inside an unquoted field, text after a closing quote) is broken.  Possessive
quantifiers keep the match linear in the line length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.functions.columns import parse_year

# Field order of a delivered catalogue line (the header line names them
# ISBN, Book-Title, Book-Author, Year-Of-Publication, Publisher,
# Image-URL-S, Image-URL-M, Image-URL-L).
FEED_FIELDS = ["isbn", "title", "author", "year_text", "publisher", "image_url_s", "image_url_m", "image_url_l"]

_FIELD = r'("(?:[^"]|"")*+"|[^,"]*+)'
LINE_PATTERN = "^" + ",".join([_FIELD] * len(FEED_FIELDS)) + r"\z"


def _field_value(raw: Column) -> Column:
    """Value of one matched field: quotes stripped and un-doubled; an empty unquoted field is NULL."""
    quoted = F.startswith(raw, F.lit('"'))
    unquoted = F.when(raw != F.lit(""), raw)
    body = F.substring(raw, F.lit(2), F.length(raw) - F.lit(2))
    return F.when(quoted, F.regexp_replace(body, F.lit('""'), F.lit('"'))).otherwise(unquoted)


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed listings, quarantined broken lines); header lines (line 1) yield neither."""
    body = feed.where(F.col("line_no") != F.lit(1))
    valid = F.coalesce(F.col("line").rlike(LINE_PATTERN), F.lit(False))
    tagged = body.withColumn("_valid", valid)
    parsed = tagged.where(F.col("_valid")).select(
        "file_name",
        "line_no",
        *[_field_value(F.regexp_extract("line", LINE_PATTERN, i + 1)).alias(name) for i, name in enumerate(FEED_FIELDS)],
    )
    parsed = parsed.select(
        "file_name",
        "line_no",
        "isbn",
        "title",
        "author",
        "year_text",
        parse_year(F.col("year_text")).alias("pub_year"),
        "publisher",
        "image_url_s",
        "image_url_m",
        "image_url_l",
    )
    quarantine = tagged.where(~F.col("_valid")).select("file_name", "line_no", "line")
    return parsed, quarantine


def infer_feed_types(parsed_text: DataFrame, columns: list[str]) -> dict[str, str]:
    """Pick BIGINT, DOUBLE or STRING per column from the data, as a CSV reader's inference would.

    One aggregation pass checks whether every non-NULL value of a column
    casts; only the resulting handful of flags reaches the driver.
    """
    checks = []
    for c in columns:
        col = F.col(c)
        checks.append(F.bool_and(col.isNull() | col.try_cast("bigint").isNotNull()).alias(f"{c}__int"))
        checks.append(F.bool_and(col.isNull() | col.try_cast("double").isNotNull()).alias(f"{c}__dbl"))
    flags = parsed_text.agg(*checks).first()
    types = {}
    for c in columns:
        if flags[f"{c}__int"]:
            types[c] = "bigint"
        elif flags[f"{c}__dbl"]:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def inferred_feed(feed: DataFrame) -> DataFrame:
    """Exploratory load: valid lines with each field's type inferred from the data.

    Like a CSV reader with schema inference, an ISBN of digits only becomes a
    number and loses its leading zeros; use :func:`split_feed` for the typed load.
    """
    parsed, _ = split_feed(feed)
    text = parsed.select("file_name", "line_no", *[F.col(c).alias(c) for c in FEED_FIELDS])
    types = infer_feed_types(text, FEED_FIELDS)
    return text.select("file_name", "line_no", *[F.col(c).try_cast(t).alias(c) for c, t in types.items()])
