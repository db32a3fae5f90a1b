"""Result shaping: column projection and the long (one row per bar) form of reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_COLUMNS = ("report", "category", "series", "value")


def project_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns; `columns` maps output name -> input name."""
    return df.select(*[F.col(src).alias(out) for out, src in columns.items()])


def _bars(key: str, values: Sequence[str], report: str | None) -> Column:
    """One struct per value column: (report?, category, series, value)."""
    head = [F.lit(report).alias("report")] if report is not None else []
    return F.array(
        *[
            F.struct(
                *head,
                F.col(key).cast("string").alias("category"),
                F.lit(v).alias("series"),
                F.col(v).cast("double").alias("value"),
            )
            for v in values
        ]
    )


def report_series(report: DataFrame, key: str, values: Sequence[str] | None = None) -> DataFrame:
    """One row per (key, value column): category string, series string, value double.

    Zero counts stay as rows with 0 and NULL means stay NULL. One projection (an inline
    of one struct per value column), so it adds no shuffle and little planning.
    """
    values = list(values) if values is not None else [c for c in report.columns if c != key]
    return report.select(F.inline(_bars(key, values, None)))


def stack_reports(reports: Mapping[str, tuple[DataFrame, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Stack named reports in long form with a leading ``report`` column.

    `reports` maps report name -> (report DataFrame, its key column). Columns in `keep`
    come first and are repeated on every row.
    """
    parts = []
    for name, (df, key) in reports.items():
        values = [c for c in df.columns if c != key and c not in keep]
        parts.append(df.select(*keep, F.inline(_bars(key, values, name))))
    return reduce(DataFrame.union, parts)
