"""Scalar expressions on boundary values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratings_engine.functions import age_band, band_start, canonical_isbn, cohort, explicit, isbn_valid, parse_year
from ratings_engine.functions import normal_title

NAN = float("nan")


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_age_bands_are_right_closed(spark):
    ages = [(0.0,), (5.0,), (5.5,), (10.0,), (20.5,), (96.0,), (100.0,), (100.5,), (-1.0,), (None,), (NAN,)]
    labels = values(spark, ages, "age double", age_band(F.col("age")))
    starts = values(spark, ages, "age double", band_start(F.col("age")))
    assert labels == ["0-5", "0-5", "6-10", "6-10", "21-25", "96-100", "96-100", "Unknown", "Unknown", "Unknown", "Unknown"]
    assert starts == [0, 0, 6, 6, 21, 96, 96, None, None, None, None]


def test_cohorts_are_closed_ranges_with_a_catch_all(spark):
    ages = [(9.0,), (10.0,), (20.0,), (20.5,), (21.0,), (30.5,), (50.0,), (51.0,), (None,), (NAN,)]
    got = values(spark, ages, "age double", cohort(F.col("age")))
    assert got == ["51+", "10-20", "10-20", "51+", "21-30", "51+", "41-50", "51+", "51+", "51+"]


def test_explicit_excludes_zero_null_nan_and_negatives(spark):
    rows = [(0.0,), (1.0,), (7.5,), (11.0,), (-1.0,), (None,), (NAN,)]
    assert values(spark, rows, "r double", explicit(F.col("r"))) == [False, True, True, True, False, False, False]


def test_year_parses_one_to_four_ascii_digits_only(spark):
    rows = [("0",), ("1999",), ("2036",), ("DK",), ("12345",), ("1999 ",), (" 1999",), ("1999\n",), ("１９９９",), ("",), (None,)]
    got = values(spark, rows, "y string", parse_year(F.col("y")))
    assert got == [0, 1999, 2036, None, None, None, None, None, None, None, None]


def _check_digit_ok(isbn: str) -> bool:
    if len(isbn) != 10 or not isbn[:9].isascii() or not isbn[:9].isdigit() or isbn[9] not in "0123456789X":
        return False
    digits = [int(c) for c in isbn[:9]] + [10 if isbn[9] == "X" else int(isbn[9])]
    return sum((10 - i) * d for i, d in enumerate(digits)) % 11 == 0


def test_isbn_check_matches_the_weighted_sum_rule(spark):
    # Made-up ISBN strings: well-formed ones, near misses and dirty spellings.
    candidates = ["0306406152", "0306406153", "080442957X", "080442957x", "0000000000", "123456789X",
                  " 0306406152", "0306406152 ", "0-306-40615-2", "03064061", "030640615212", "ABCDEFGHIJ", "", None]
    got = values(spark, [(c,) for c in candidates], "i string", isbn_valid(F.col("i")))
    assert got == [False if c is None else _check_digit_ok(c) for c in candidates]


def test_canonical_isbn_removes_spaces_hyphens_and_lower_x(spark):
    rows = [("080442957x",), (" 0306406152",), ("0-306-40615-2",), ("0306406153",), ("080442957X",)]
    got = values(spark, rows, "i string", canonical_isbn(F.col("i")))
    assert got == ["080442957X", "0306406152", "0306406152", None, "080442957X"]


def test_title_key_ignores_case_space_and_compatibility_forms(spark):
    rows = [("  The   Hobbit ",), ("ＴＨＥ　Ｈｏｂｂｉｔ",), ("the hobbit",), ("Cafe\u0301",), ("Caf\u00e9",), (None,)]
    got = values(spark, rows, "t string", normal_title(F.col("t")))
    assert got[:3] == ["the hobbit"] * 3
    assert got[3] == got[4] == "café"
    assert got[5] is None
    assert values(spark, [(g,) for g in got[:5]], "t string", normal_title(F.col("t"))) == got[:5]
    assert math.isnan(NAN)
