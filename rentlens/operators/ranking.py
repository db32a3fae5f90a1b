"""Ranking: the k lowest or highest groups, overall or within each group.

Ties in the metric go to the smaller key (binary, that is code-point, order) and NULL
metrics sort last, so the result is the same under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, tie_break: str | Sequence[str], descending: bool) -> list[Column]:
    ties = [tie_break] if isinstance(tie_break, str) else list(tie_break)
    first = F.desc_nulls_last(metric) if descending else F.asc_nulls_last(metric)
    return [first] + [F.asc_nulls_last(t) for t in ties]


def bottom_k(df: DataFrame, metric: str, tie_break: str | Sequence[str], k: int = 10) -> DataFrame:
    """The k rows with the smallest `metric`, ascending; all rows if there are fewer.

    orderBy + limit plans as TakeOrderedAndProject: each task keeps its k best rows and
    only those reach the final merge, so no full sort or shuffle of the input happens.
    """
    return df.orderBy(*_order(metric, tie_break, False)).limit(k)


def top_k(df: DataFrame, metric: str, tie_break: str | Sequence[str], k: int = 10) -> DataFrame:
    """The k rows with the largest `metric`, descending; all rows if there are fewer."""
    return df.orderBy(*_order(metric, tie_break, True)).limit(k)


def top_k_within(
    df: DataFrame,
    group: str | Sequence[str],
    metric: str,
    tie_break: str | Sequence[str],
    k: int = 10,
    descending: bool = False,
    rank_name: str = "rank",
) -> DataFrame:
    """The k best rows of every group with their position 1..k as `rank_name`.

    Meant for inputs that are already aggregated (one row per group member), so each
    window partition is small; Spark's window group-limit keeps only k rows per task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*_order(metric, tie_break, descending))
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
