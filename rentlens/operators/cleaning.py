"""Cleaning of raw listing rows into the table every report reads.

The steps run in a fixed order, because the order changes the result:

1. drop the unused free-text, link and location columns,
2. derive ``region_first``, the region text before its first '/',
3. remove every row with NULL or NaN in any remaining column, including columns no
   report uses (a NULL ``lat`` is harmless, a NULL ``laundry_options`` is not),
4. convert the measures and flags to int leniently (bad values become NULL, row stays).

All steps are narrow projections and filters: no shuffle, and Catalyst pushes a later
filter on ``state`` through them into the file scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions.casts import lenient_int
from rentlens.functions.columns import (
    INTEGER_COLUMNS,
    REGION_KEY,
    REQUIRED_COLUMNS,
    UNUSED_COLUMNS,
)
from rentlens.functions.text import region_prefix


def require_columns(df: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS) -> None:
    """Raise ValueError naming the first of `columns` that `df` lacks."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise ValueError(f"listings input lacks required column {name!r}")


def drop_columns(df: DataFrame, columns: Iterable[str] = UNUSED_COLUMNS) -> DataFrame:
    """Remove `columns`; names that are absent are ignored."""
    return df.drop(*columns)


def add_region_first(df: DataFrame, source: str = "region", sep: str = "/") -> DataFrame:
    """Add ``region_first``: the text of `source` before its first `sep`, untrimmed."""
    return df.withColumn(REGION_KEY, region_prefix(source, sep))


def missing_value(df: DataFrame, name: str) -> Column:
    """True where column `name` of `df` is NULL, or NaN for floating-point columns."""
    data_type = df.schema[name].dataType
    c = F.col(name)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Remove rows with NULL or NaN in any column of `subset` (default: all columns).

    Empty text is a value and keeps its row.
    """
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def cast_integers(df: DataFrame, columns: Iterable[str] = INTEGER_COLUMNS) -> DataFrame:
    """Convert `columns` in place to int with the lenient rule; one projection."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: lenient_int(c, types[c]) for c in columns})


def filter_state(df: DataFrame, state: str) -> DataFrame:
    """Keep the rows of one state by exact, case-sensitive equality."""
    return df.where(F.col("state") == F.lit(state))


def clean_listings(df: DataFrame) -> DataFrame:
    """Drop unused columns, add region_first, remove incomplete rows, convert leniently."""
    require_columns(df)
    return (
        df.transform(drop_columns)
        .transform(add_region_first)
        .transform(drop_incomplete)
        .transform(cast_integers)
    )


def first_missing_column(df: DataFrame, columns: Iterable[str]) -> Column:
    """Name of the first of `columns` that is NULL or NaN in the row, else NULL."""
    branches: Column | None = None
    for name in columns:
        cond = missing_value(df, name)
        branches = F.when(cond, F.lit(name)) if branches is None else branches.when(cond, F.lit(name))
    if branches is None:
        return F.lit(None).cast("string")
    return branches


def kept_columns(df: DataFrame) -> list[str]:
    """The raw columns that the cleaning keeps, in input order."""
    unused = set(UNUSED_COLUMNS)
    return [c for c in df.columns if c not in unused]


def conversion_failed(df: DataFrame, name: str) -> Column:
    """True where `name` holds a value that the lenient conversion turns into NULL."""
    return F.col(name).isNotNull() & lenient_int(name, df.schema[name].dataType).isNull()


def null_text_tokens(df: DataFrame, tokens: Iterable[str] = ("NaN",)) -> DataFrame:
    """Turn text cells equal to one of `tokens` into NULL.

    CSV exports write a missing number as 'NaN'; read as text it would otherwise pass the
    completeness rule.
    """
    tokens = list(tokens)
    exprs = {
        f.name: F.when(F.col(f.name).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(exprs) if exprs else df


# DuckDB form of the lenient conversion of a text column, used by the tests as an
# independent statement of the rule: a text value counts as a number only when it is a
# plain decimal with optional sign, fraction and exponent; it is then truncated.
def lenient_text_int_sql(column: str) -> str:
    """DuckDB expression converting text `column` to int by the lenient rule."""
    return (
        f"CASE WHEN regexp_full_match({column}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({column}, E' \\t\\r\\n') AS DOUBLE)) AS INTEGER) END"
    )


# DuckDB form of the completeness rule over the 18 kept raw columns.
COMPLETE_ROW_SQL = """id IS NOT NULL AND region IS NOT NULL AND price IS NOT NULL AND type IS NOT NULL
  AND sqfeet IS NOT NULL AND beds IS NOT NULL AND baths IS NOT NULL AND NOT isnan(baths)
  AND cats_allowed IS NOT NULL AND dogs_allowed IS NOT NULL AND smoking_allowed IS NOT NULL
  AND wheelchair_access IS NOT NULL AND electric_vehicle_charge IS NOT NULL
  AND comes_furnished IS NOT NULL AND laundry_options IS NOT NULL
  AND parking_options IS NOT NULL AND state IS NOT NULL AND posted_at IS NOT NULL
  AND scraped_at IS NOT NULL"""

# DuckDB form of clean_listings over a view named rental_posts.
CLEAN_LISTINGS_SQL = f"""
SELECT id, region,
       {lenient_text_int_sql("price")} AS price,
       type,
       TRY_CAST(sqfeet AS INTEGER) AS sqfeet,
       TRY_CAST(beds AS INTEGER) AS beds,
       TRY_CAST(trunc(baths) AS INTEGER) AS baths,
       TRY_CAST(cats_allowed AS INTEGER) AS cats_allowed,
       TRY_CAST(dogs_allowed AS INTEGER) AS dogs_allowed,
       smoking_allowed, wheelchair_access, electric_vehicle_charge, comes_furnished,
       laundry_options, parking_options, state, posted_at, scraped_at,
       split_part(region, '/', 1) AS region_first
FROM rental_posts
WHERE {COMPLETE_ROW_SQL}
"""


def clean_export_records(records: DataFrame) -> DataFrame:
    """Clean all-text export records the way clean_listings cleans the crawl.

    The one difference: CSV writes a missing number as 'NaN', so that text counts as
    missing too before the completeness rule runs.
    """
    require_columns(records)
    return (
        records.transform(drop_columns)
        .transform(null_text_tokens)
        .transform(add_region_first)
        .transform(drop_incomplete)
        .transform(cast_integers)
    )
