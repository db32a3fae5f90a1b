"""Column expressions and constants shared by the operators."""

from rentlens.functions.casts import lenient_int
from rentlens.functions.columns import (
    BED_BUCKETS,
    INTEGER_COLUMNS,
    REGION_KEY,
    REQUIRED_COLUMNS,
    TYPE_BUCKETS,
    UNUSED_COLUMNS,
)
from rentlens.functions.text import normalised_region, region_prefix

__all__ = [
    "BED_BUCKETS",
    "INTEGER_COLUMNS",
    "REGION_KEY",
    "REQUIRED_COLUMNS",
    "TYPE_BUCKETS",
    "UNUSED_COLUMNS",
    "lenient_int",
    "normalised_region",
    "region_prefix",
]
