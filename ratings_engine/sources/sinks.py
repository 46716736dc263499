"""File sources and sinks beyond the Parquet inputs: CSV exports and JSON response records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Scan a CSV export with a header and inferred types (an exploratory load).

    Doubled quotes inside quoted fields are read as one quote.  Inference
    turns digit-only ISBNs into numbers; use :func:`read_csv_typed` for data work.
    """
    return spark.read.csv(path, header=True, inferSchema=True, escape='"', multiLine=False)


def read_csv_typed(spark: SparkSession, path: str, columns: dict[str, str], types: dict[str, T.DataType]) -> DataFrame:
    """Scan named CSV columns as text and convert them without failing on dirty values.

    ``columns`` maps header names to output names; ``types`` gives the output
    type of converted columns.  Columns are selected by name, so extra or
    reordered columns in the file do not matter; a value that does not
    convert becomes NULL.  Quoted fields may hold commas, quotes and line breaks.
    An empty field is NULL and a quoted empty one is empty text; all other text is
    kept as it is, ``NULL`` and ``N/A`` included.

    Records may go over several lines, so a file is read by one task: large exports
    should come as a folder of files with the same header.
    """
    # Spark puts this text in place of an empty field and then reads it as NULL; no file can hold it.
    absent = f"absent-{uuid.uuid4()}"
    raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=True, nullValue=absent)
    out = []
    for header, name in columns.items():
        c = F.col(f"`{header}`")
        out.append((c.try_cast(types[name]) if name in types else c).alias(name))
    return raw.select(*out)


def write_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, keeping NULL fields as explicit nulls."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records written by :func:`write_records` with their declared schema."""
    return spark.read.schema(schema).json(path)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write CSV files with a header that :func:`read_csv_typed` reads back exactly.

    NULL becomes an empty field and empty text a quoted empty one; outer spaces are kept.
    """
    df.write.mode("errorifexists").csv(
        path, header=True, escape='"', nullValue="", emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
