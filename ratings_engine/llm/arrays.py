"""Column expressions over the words of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column, separators: str = BLANK) -> Column:
    """The words of a text in order; none if it is null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{separators}+"), "")
