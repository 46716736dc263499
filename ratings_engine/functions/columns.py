"""Scalar column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and are safe under ANSI mode (no cast that can
raise on dirty text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(c: Column) -> Column:
    """True when a floating-point value is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def explicit(c: Column) -> Column:
    """True for an explicit rating: present and greater than zero.

    Zero is an implicit interaction.  Spark orders NaN above every number, so
    NaN is excluded explicitly rather than through the comparison.
    """
    return present(c) & (c > F.lit(0.0))


def parse_year(c: Column) -> Column:
    """A delivered year as INT when it is 1 to 4 ASCII digits and nothing else, else NULL."""
    return F.when(c.rlike(r"^[0-9]{1,4}\z"), c.try_cast("int"))


def isbn_valid(c: Column) -> Column:
    """ISBN-10 check: 9 ASCII digits, a digit or upper-case X, weighted sum divisible by 11.

    Position i (1-based) carries weight 11 - i; a final X stands for 10.
    """
    shape = c.rlike(r"^[0-9]{9}[0-9X]\z")
    total = F.lit(0)
    for i in range(9):
        total = total + F.lit(10 - i) * F.substring(c, i + 1, 1).try_cast("int")
    last = F.substring(c, 10, 1)
    total = total + F.when(last == F.lit("X"), F.lit(10)).otherwise(last.try_cast("int"))
    return F.coalesce(F.when(shape, F.pmod(total, F.lit(11)) == F.lit(0)), F.lit(False))


def canonical_isbn(c: Column) -> Column:
    """Spaces and hyphens removed and a lower-case x upper-cased, when that is a valid ISBN-10."""
    cleaned = F.translate(F.regexp_replace(c, r"[ \-]", ""), "x", "X")
    return F.when(isbn_valid(cleaned), cleaned)


# Five-year reader age bands: '0-5' holds ages 0 to 5 inclusive, then each band
# (5j, 5j + 5] is labelled '<5j+1>-<5j+5>' up to '96-100'.
BAND_WIDTH = 5
BAND_MAX_AGE = 100
UNKNOWN_BAND = "Unknown"


def band_start(age: Column) -> Column:
    """First number of the age band label, NULL when the age has no band."""
    known = present(age) & (age >= F.lit(0.0)) & (age <= F.lit(float(BAND_MAX_AGE)))
    upper = F.ceil(age / F.lit(BAND_WIDTH)).cast("int") * F.lit(BAND_WIDTH)
    return F.when(known & (age <= F.lit(float(BAND_WIDTH))), F.lit(0)).when(
        known, upper - F.lit(BAND_WIDTH - 1)
    )


def age_band(age: Column) -> Column:
    """Label of the five-year band holding ``age``, or 'Unknown'."""
    start = band_start(age)
    end = F.when(start == F.lit(0), F.lit(BAND_WIDTH)).otherwise(start + F.lit(BAND_WIDTH - 1))
    return F.coalesce(F.concat(start.cast("string"), F.lit("-"), end.cast("string")), F.lit(UNKNOWN_BAND))


# Reading cohorts used by the cohort reports; closed ranges, everything else is the last label.
COHORTS = [("10-20", 10, 20), ("21-30", 21, 30), ("31-40", 31, 40), ("41-50", 41, 50)]
OTHER_COHORT = "51+"


def cohort(age: Column) -> Column:
    """Reading cohort of an age: closed ranges, and '51+' for NULL, NaN, gaps and the rest."""
    expr = None
    for label, low, high in COHORTS:
        cond = present(age) & age.between(float(low), float(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_COHORT))


def nulls_last_key(c: Column) -> list[Column]:
    """Sort-key pair giving ascending order with NULLs last inside a struct comparison."""
    return [c.isNull(), c]
