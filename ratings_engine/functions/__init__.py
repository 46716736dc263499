"""Scalar expressions: rating validity, year and ISBN parsing, age bands and cohorts, title keys."""

from ratings_engine.functions.columns import (
    age_band,
    band_start,
    canonical_isbn,
    cohort,
    explicit,
    isbn_valid,
    parse_year,
    present,
)
from ratings_engine.functions.text import normal_title

__all__ = [
    "age_band",
    "band_start",
    "canonical_isbn",
    "cohort",
    "explicit",
    "isbn_valid",
    "normal_title",
    "parse_year",
    "present",
]
