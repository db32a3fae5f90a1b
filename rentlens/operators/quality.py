"""Data-quality profiles of the raw crawl.

Every profile is one aggregate pass: per-column counts are computed together in a single
global aggregate (partial per task, one small final merge) and then unpivoted to one
row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions.casts import lenient_int
from rentlens.functions.columns import INTEGER_COLUMNS
from rentlens.operators.cleaning import (
    conversion_failed,
    first_missing_column,
    kept_columns,
    missing_value,
)


def _per_column(df: DataFrame, counts: dict[str, object], value_name: str) -> DataFrame:
    """Unpivot a one-row DataFrame of per-column counts to (column_name, value_name)."""
    wide = df.agg(*[c.alias(name) for name, c in counts.items()])
    return wide.unpivot([], list(counts), "column_name", value_name)


def null_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: row count, NULL count and NaN count (0 for non-floating columns)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in raw.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"null__{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(f.name)).alias(f"nan__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nan__{f.name}"))
    wide = raw.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"null__{f.name}").alias("n_null"),
                    F.col(f"nan__{f.name}").alias("n_nan"),
                )
                for f in raw.schema.fields
            ]
        )
    )
    return wide.select("n_rows", stacked).select("column_name", "n_rows", "n_null", "n_nan")


def rejects_by_column(raw: DataFrame) -> DataFrame:
    """Per kept column: rows in which it is NULL or NaN, whatever other columns hold."""
    counts = {c: F.count_if(missing_value(raw, c)) for c in kept_columns(raw)}
    return _per_column(raw, counts, "n_missing")


def rejected_rows(raw: DataFrame, key: Sequence[str] = ("id", "scraped_at")) -> DataFrame:
    """Rows the completeness rule removes, with the first kept column that is missing."""
    reason = first_missing_column(raw, kept_columns(raw))
    return raw.select(*key, reason.alias("first_missing_column")).where(
        F.col("first_missing_column").isNotNull()
    )


def complete_rows(raw: DataFrame) -> DataFrame:
    """Kept columns of the rows without NULL or NaN in any of them, values unconverted."""
    kept = kept_columns(raw)
    return raw.select(*kept).dropna(how="any")


def conversion_failures(complete: DataFrame, columns: Sequence[str] = INTEGER_COLUMNS) -> DataFrame:
    """Per converted column: values that are present but become NULL when converted."""
    counts = {c: F.count_if(conversion_failed(complete, c)) for c in columns}
    return _per_column(complete, counts, "n_failed")


def dirty_price_texts(raw: DataFrame) -> DataFrame:
    """Distinct non-null price texts that do not convert to an integer, with their row counts."""
    price_type = raw.schema["price"].dataType
    return (
        raw.where(F.col("price").isNotNull() & lenient_int("price", price_type).isNull())
        .groupBy(F.col("price").cast("string").alias("price_text"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def lenient_integers(raw: DataFrame, key: Sequence[str] = ("id", "scraped_at")) -> DataFrame:
    """Every raw row with the measure and flag columns converted to int leniently."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(*key, *[lenient_int(c, types[c]).alias(c) for c in ("price", "sqfeet", "beds", "baths", "cats_allowed", "dogs_allowed")])


def unknown_values(raw: DataFrame, column: str, known: DataFrame, known_column: str, count_name: str = "n_posts") -> DataFrame:
    """Distinct non-null values of `column` that equal no value of the reference list.

    Rows are counted per value first, so the anti-join sees one row per distinct value;
    the reference side is small and adaptive execution broadcasts it after measuring it.
    """
    counted = raw.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    ref = known.select(F.col(known_column).alias(column)).distinct()
    return counted.join(ref, on=column, how="left_anti")


def posts_per_site(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Raw rows per regional site, 0 for sites with none; unmatched posts count nowhere."""
    counted = raw.where(F.col("region_url").isNotNull()).groupBy("region_url").agg(F.count(F.lit(1)).alias("n_posts"))
    return (
        sites.select("region_url", "region", "state")
        .join(counted, on="region_url", how="left")
        .select("region_url", "region", "state", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"))
    )
