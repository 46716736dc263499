"""Parsing delivered catalogue lines: valid shapes, every kind of broken line, and type inference."""

from __future__ import annotations

from ratings_engine.sources.feed import inferred_feed, split_feed

HEADER = "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L"

# Made-up delivery lines for the test, covering quoting rules and broken shapes.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "0306406152,Plain Title,Ann Author,1999,North Press,s,m,l"),
    ("a.csv", 3, '0306406153,"Title, with comma","Say ""hi"", ok",DK,"",s,,l'),
    ("a.csv", 4, "0000000001,Too few,fields"),
    ("a.csv", 5, "0000000002,Too,many,fields,1,2,3,4,5"),
    ("a.csv", 6, '0000000003,"Open quote,a,1999,p,s,m,l'),
    ("a.csv", 7, '0000000004,Quote"inside,a,1999,p,s,m,l'),
    ("a.csv", 8, '0000000005,"Closed"after,a,1999,p,s,m,l'),
    ("a.csv", 9, ""),
    ("b.csv", 1, HEADER),
    ("b.csv", 2, "  0306406152 ,  Padded  ,,0,,,,"),
    ("b.csv", 3, '0306406154,"""Quoted at both ends""",a,12345,p,s,m,l'),
]


def feed_frame(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_valid_lines_parse_verbatim(spark):
    parsed, _ = split_feed(feed_frame(spark))
    rows = {(r.file_name, r.line_no): r for r in parsed.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3)}
    plain = rows[("a.csv", 2)]
    assert (plain.isbn, plain.title, plain.year_text, plain.pub_year) == ("0306406152", "Plain Title", "1999", 1999)
    quoted = rows[("a.csv", 3)]
    assert quoted.title == "Title, with comma"
    assert quoted.author == 'Say "hi", ok'
    assert quoted.pub_year is None
    assert quoted.publisher == ""  # a quoted empty field is an empty string
    assert quoted.image_url_m is None  # an empty unquoted field is missing
    padded = rows[("b.csv", 2)]
    assert (padded.isbn, padded.title, padded.author, padded.pub_year) == ("  0306406152 ", "  Padded  ", None, 0)
    assert rows[("b.csv", 3)].title == '"Quoted at both ends"'
    assert rows[("b.csv", 3)].pub_year is None


def test_broken_lines_are_quarantined_and_headers_skipped(spark):
    _, broken = split_feed(feed_frame(spark))
    got = sorted((r.file_name, r.line_no) for r in broken.collect())
    assert got == [("a.csv", n) for n in range(4, 10)]


def test_inferred_load_guesses_types_from_data(spark):
    df = inferred_feed(feed_frame(spark))
    types = dict(df.dtypes)
    assert types["title"] == "string"
    assert types["year_text"] == "string"  # 'DK' keeps the column text
    assert df.count() == 4
