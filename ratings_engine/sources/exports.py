"""The three CSV exports of a book-rating site, loaded into the tables that the jobs read."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_engine.sources.sinks import read_csv_typed
from ratings_engine.sources.tables import SCHEMAS, table_path

#: CSV header and table column, for each export.
HEADERS = {
    "books": {
        "ISBN": "isbn",
        "Book-Title": "title",
        "Book-Author": "author",
        "Year-Of-Publication": "year_of_publication",
        "Publisher": "publisher",
        "Image-URL-S": "image_url_s",
        "Image-URL-M": "image_url_m",
        "Image-URL-L": "image_url_l",
    },
    "users": {"User-ID": "user_id", "Location": "location", "Age": "age"},
    "ratings": {"User-ID": "user_id", "ISBN": "isbn", "Book-Rating": "rating"},
}


def load_csv_exports(spark: SparkSession, csv_dir: str, data_dir: str) -> None:
    """Write ``books.csv``, ``users.csv`` and ``ratings.csv`` of one folder as input tables of another.

    Numbers that do not parse become NULL.  The exports have no times, so
    ``rated_at`` and ``ingested_at`` are NULL.  Existing tables are not overwritten.
    """
    for name, headers in HEADERS.items():
        fields = SCHEMAS[name].fields
        types = {f.name: f.dataType for f in fields if f.dataType != T.StringType()}
        rows = read_csv_typed(spark, f"{csv_dir.rstrip('/')}/{name}.csv", headers, types)
        missing = {f.name: F.lit(None).cast(f.dataType) for f in fields if f.name not in rows.columns}
        rows.withColumns(missing).write.mode("errorifexists").parquet(table_path(data_dir, name))
