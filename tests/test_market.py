"""Supply, price histories, site activity, amenities and the merged table, against SQL and brute force."""

from __future__ import annotations

import csv
import io
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from rentlens.plans.offers import best_offers_by_region


def whole(value) -> int | None:
    """A value as a 32-bit integer, truncated toward zero."""
    try:
        number = int(Decimal(str(value).strip()))
    except (InvalidOperation, ValueError, OverflowError):
        return None
    return number if -(2**31) <= number < 2**31 else None


def test_best_offers_compare_rooms_of_different_kinds(spark):
    # Made-up homes: (id, price, sqfeet, beds, baths). 2 has less room than 1 for more rent; 4 and 5 are equal.
    homes = [(1, 900, 700, 2, 1), (2, 950, 700, 1, 1), (3, 800, 600, 1, 1), (4, 900, 500, 1, 2), (5, 900, 500, 1, 2), (6, 99, 900, 9, 9), (7, 900, None, 3, 3)]
    listings = spark.createDataFrame([(i, "ca", "here", *rest) for i, *rest in homes], "id long, state string, region_first string, price int, sqfeet int, beds int, baths int")
    assert sorted(row["id"] for row in best_offers_by_region(listings).collect()) == [1, 3, 4, 5]
