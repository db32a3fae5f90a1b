"""Document fingerprints by winnowing, as column expressions.

A text is a row of units: words, pieces of very long words, single ideographs and punctuation
marks. Every k units in a row are hashed, and every w neighbouring hashes select their minimum,
the rightmost of equals. Two texts that share w + k - 1 units in a row are therefore certain to
select the same hash there. Positions are kept with the hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K, W = 3, 4
UNIT = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]{1,16}+|[^\s\p{L}\p{M}\p{N}]"
_POSITIONS = 1 << 31


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """`df` with a fingerprint column for each text column; `columns` maps text to new names.

    A fingerprint is an array of selections in text order, each one number: the hash times 2^31,
    plus 2^31 - 1 less the position of its first unit. So the least selection of a window
    is its smallest hash at the rightmost position. Letter case and white space do not count. A
    text with fewer than `K` units is hashed as a whole; one without units, or null, has an empty
    fingerprint. `df` must not have columns that begin with `_units_` or `_hashes_`.
    """
    # Each step is a column of its own, since the next one looks at several of its elements.
    steps = (
        {f"_units_{name}": F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(UNIT), 0) for text, name in columns.items()},
        {f"_hashes_{name}": _hashes(f"_units_{name}") for name in columns.values()},
        {name: F.array_distinct(_full(_minima(f"_hashes_{name}"), W)) for name in columns.values()},
    )
    for step in steps:
        df = df.withColumns(step)
    return df.drop(*steps[0], *steps[1])


def likeness(a: str, b: str) -> Column:
    """Shared hashes of two fingerprint columns as a share of all, 1 if both are empty."""
    left, right = (F.array_distinct(F.transform(x, lambda s: F.shiftright(s, 31))) for x in (a, b))
    shared = F.size(F.array_intersect(left, right))
    return F.coalesce(F.try_divide(shared, F.size(left) + F.size(right) - shared), F.lit(1.0))


def digest(fingerprint: str) -> Column:
    """A fingerprint column as a short text that is equal for equal fingerprints."""
    return F.sha2(F.array_join(F.col(fingerprint).cast("array<string>"), ","), 256)


def _hashes(units: str) -> Column:
    def one(unit: Column, i: Column) -> Column:
        row = F.hash(unit, *(F.get(units, i + j) for j in range(1, K)))
        return row.cast("long") * _POSITIONS + (_POSITIONS - 1 - i)

    return _full(F.transform(units, one), K)


def _minima(hashes: str) -> Column:
    return F.transform(hashes, lambda least, i: F.least(least, *(F.get(hashes, i + j) for j in range(1, W))))


def _full(values: Column, width: int) -> Column:
    """Without the last values, which stand for less than a full width; at least one is left."""
    return F.slice(values, F.lit(1), F.greatest(F.size(values) - (width - 1), F.lit(1)))
