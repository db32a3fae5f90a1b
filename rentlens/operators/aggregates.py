"""Grouped aggregates: means, bucket counts and the additive listing summary.

Every aggregate here is decomposable (sums and counts), so Spark plans a partial
aggregate before the shuffle and a final one after it. A state holding a third of all
rows therefore sends one partial row per map task across the network, not its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions.columns import BED_BUCKETS, REGION_KEY, TYPE_BUCKETS

# Count columns of the pet reports, as output column -> (flag column, flag value).
PET_FLAGS = {
    "cats_disallowed_count": ("cats_allowed", 0),
    "dogs_allowed_count": ("dogs_allowed", 1),
    "cats_allowed_count": ("cats_allowed", 1),
}

TYPE_COLUMNS = tuple(TYPE_BUCKETS)
BED_COLUMNS = tuple(BED_BUCKETS)
PET_COLUMNS = tuple(PET_FLAGS)

# Additive columns of the per (state, region_first) summary, in output order.
SUMMARY_MEASURES = ("price", "sqfeet")
SUMMARY_COLUMNS = (
    "n_listings",
    "price_sum",
    "price_count",
    "sqfeet_sum",
    "sqfeet_count",
) + TYPE_COLUMNS + BED_COLUMNS + PET_COLUMNS


def count_predicates() -> dict[str, Column]:
    """Predicate of every bucket count column, keyed by output column name."""
    preds: dict[str, Column] = {}
    for name, value in TYPE_BUCKETS.items():
        preds[name] = F.col("type") == F.lit(value)
    for name, value in BED_BUCKETS.items():
        preds[name] = F.col("beds") == F.lit(value)
    for name, (flag, value) in PET_FLAGS.items():
        preds[name] = F.col(flag) == F.lit(value)
    return preds


def mean_from(sum_col: Column, count_col: Column) -> Column:
    """Mean as exact integer sum over count; NULL when the count is 0.

    Dividing once at the end keeps the result independent of how rows were split over
    tasks and lets summaries be combined before the division.
    """
    return F.try_divide(sum_col.cast("double"), count_col)


def mean_of(measure: str) -> Column:
    """Mean of the non-null values of `measure`, NULL if there are none."""
    return mean_from(F.sum(measure), F.count(measure))


def group_mean(df: DataFrame, by: str | Sequence[str], measure: str, name: str | None = None) -> DataFrame:
    """Mean of `measure` per group as ``avg_<measure>``, ignoring NULLs."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(mean_of(measure).alias(name or f"avg_{measure}"))


def category_counts(df: DataFrame, by: str | Sequence[str], column: str, buckets: Mapping[str, object]) -> DataFrame:
    """Count rows of each group whose `column` equals each bucket value.

    `buckets` maps output column -> value. Values outside the buckets count nowhere, but
    their rows still create their group, so an empty cell is 0, never NULL.
    """
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(
        *[F.count_if(F.col(column) == F.lit(v)).alias(name) for name, v in buckets.items()]
    )


def flag_counts(df: DataFrame, by: str | Sequence[str], predicates: Mapping[str, Column]) -> DataFrame:
    """Count rows of each group matching each of independent `predicates`."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def summary_aggregates() -> list[Column]:
    """Aggregate expressions of the additive summary, in SUMMARY_COLUMNS order."""
    preds = count_predicates()
    exprs = [F.count(F.lit(1)).alias("n_listings")]
    for m in SUMMARY_MEASURES:
        exprs.append(F.sum(F.col(m).cast("bigint")).alias(f"{m}_sum"))
        exprs.append(F.count(m).alias(f"{m}_count"))
    exprs += [F.count_if(preds[c]).alias(c) for c in TYPE_COLUMNS + BED_COLUMNS + PET_COLUMNS]
    return exprs


def listing_summary(listings: DataFrame, keys: Sequence[str] = ("state", REGION_KEY)) -> DataFrame:
    """One additive row per (state, region_first) from which every report rolls up.

    The result is as small as the number of distinct regions, whatever the row count.
    """
    return listings.groupBy(*keys).agg(*summary_aggregates())


def rollup_summary(summary: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Add summary rows up to coarser `by` keys; sums of sums, so still exact."""
    keys = [by] if isinstance(by, str) else list(by)
    return summary.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMMARY_COLUMNS])


def with_means(summary: DataFrame) -> DataFrame:
    """Add avg_price and avg_sqfeet computed from a summary's sums and counts."""
    return summary.withColumns(
        {f"avg_{m}": mean_from(F.col(f"{m}_sum"), F.col(f"{m}_count")) for m in SUMMARY_MEASURES}
    )
