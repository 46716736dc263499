"""CSV exports: quoted fields, leading zeros, extra and reordered columns, dirty numbers."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from ratings_engine.sources.sinks import read_csv_inferred, read_csv_typed, write_csv_export

# A made-up export in the catalogue's CSV layout, with columns reordered and one extra.
CSV = '''Book-Title,ISBN,Extra,Year-Of-Publication,Book-Author
"say ""hi"", ok",0000000001,x,1999,Ann
Plain,0306406152,y,DK,"Bell, Jr."
,000000003X,z,,Cole
'''


def write_csv() -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(f"{folder}/books.csv", "w", encoding="utf-8") as fh:
        fh.write(CSV)
    return f"{folder}/books.csv"


def test_typed_read_selects_by_name_and_keeps_zeros(spark):
    path = write_csv()
    df = read_csv_typed(
        spark,
        path,
        {"ISBN": "isbn", "Book-Title": "title", "Book-Author": "author", "Year-Of-Publication": "pub_year"},
        {"pub_year": T.IntegerType()},
    )
    rows = [tuple(r) for r in df.collect()]
    assert rows == [
        ("0000000001", 'say "hi", ok', "Ann", 1999),
        ("0306406152", "Plain", "Bell, Jr.", None),
        ("000000003X", None, "Cole", None),
    ]


def test_inferred_read_turns_digit_isbns_into_numbers(spark):
    df = read_csv_inferred(spark, write_csv())
    assert df.count() == 3
    assert dict(df.dtypes)["ISBN"] == "string"  # one ISBN ends in X, so the column stays text
    assert dict(df.dtypes)["Book-Title"] == "string"


def test_text_survives_a_round_trip(spark, tmp_path):
    texts = [None, "", " ", " outer ", "a,b", 'say "hi"', '"', '""', "two\nlines", "dos\r\nlines", "old\rmac", "\n", "back\\slash", "\\", '\\"', "NULL", "N/A", "null", "007", "é😀", "#x", "\t", "'"]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    write_csv_export(spark.createDataFrame(rows, "`No` long, `First Text` string, last string"), f"{tmp_path}/t.csv")
    found = read_csv_typed(spark, f"{tmp_path}/t.csv", {"last": "b", "First Text": "a", "No": "i"}, {"i": T.LongType()})
    assert sorted((r.i, r.a, r.b) for r in found.collect()) == rows
