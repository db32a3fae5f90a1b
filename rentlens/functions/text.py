"""Text expressions on listing columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def region_prefix(column: str | Column = "region", sep: str = "/") -> Column:
    """Text before the first `sep`, or all of it; not trimmed, case kept.

    'a / b' gives 'a ', 'a/b/c' gives 'a', '/b' gives '' and NULL stays NULL.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.substring_index(c, sep, 1)


def normalised_region(column: str | Column) -> Column:
    """Region key with leading and trailing U+0020 spaces removed and letters lower-cased."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.btrim(c, F.lit(" ")))
