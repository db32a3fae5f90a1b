"""Approximate aggregates with bounded memory per group: quantiles and distinct counts.

percentile_approx keeps a Greenwald-Khanna summary per group and returns values that
occur in the data. Distinct counts use the DataSketches HyperLogLog aggregate
(hll_sketch_agg), which stores exact hashes while a group is small and switches to
registers as it grows, so small groups are counted exactly and large ones within a
fraction of a percent. Both merge partial sketches across tasks, so a group holding a
third of all rows costs one sketch per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative rank error of 1/accuracy; 10000 keeps ranks within 0.01% of the count.
QUANTILE_ACCURACY = 10000
# log2 of the HyperLogLog register count: 2^14 registers, about 0.8% standard error.
DISTINCT_LG_K = 14


def approx_quantiles(df: DataFrame, by: str | Sequence[str], column: str, fractions: Sequence[float], name: str) -> DataFrame:
    """Per group: non-null count of `column` and its approximate quantiles as an array."""
    keys = [by] if isinstance(by, str) else list(by)
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(column).alias("n_priced"),
            F.percentile_approx(column, list(fractions), QUANTILE_ACCURACY).alias(name),
        )
    )


def approx_median(df: DataFrame, by: str | Sequence[str], column: str, name: str) -> DataFrame:
    """Per group: non-null count of `column` and its approximate median."""
    keys = [by] if isinstance(by, str) else list(by)
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(column).alias("n_priced"),
            F.percentile_approx(column, 0.5, QUANTILE_ACCURACY).alias(name),
        )
    )


def approx_distinct(df: DataFrame, by: str | Sequence[str], column: str, name: str, with_rows: bool = False) -> DataFrame:
    """Per group: approximate number of distinct `column` values (and the row count)."""
    keys = [by] if isinstance(by, str) else list(by)
    # The sketch ignores empty texts, so every text gets a character in front.
    is_text = df.schema[column].dataType == T.StringType()
    value = F.concat(F.lit("="), column) if is_text else F.col(column)
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(value, DISTINCT_LG_K)).alias(name)]
    if with_rows:
        aggs.insert(0, F.count(F.lit(1)).alias("n_rows"))
    return df.groupBy(*keys).agg(*aggs)


def heavy_groups(df: DataFrame, keys: Sequence[str], share: float, name: str = "approx_count") -> DataFrame:
    """Groups holding at least `share` of all rows, with their row counts.

    Counts per group are partial aggregates (one small map per task); the total is a
    scalar subquery over the same grouped rows, so no row is joined or broadcast.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    total = counted.select(F.sum(name)).scalar()
    # An exact decimal share, so a group holding exactly that share is never lost to rounding.
    return counted.where(F.col(name) >= F.lit(Decimal(str(share))) * total)
