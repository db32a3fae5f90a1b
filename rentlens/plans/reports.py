"""The twelve listing reports of the batch job.

Two shapes cover them, each optionally limited to one state:

* ranked mean: group, average a measure, keep the ten lowest or highest groups;
* bucket counts: group, count the rows matching each of a few predicates.

Each report can be computed straight from the cleaned listings (one scan, one shuffle)
or rolled up from the additive per (state, region_first) summary, which lets a batch
build all twelve from a single scan of the input.

The per-state bedroom report groups by state. The pet reports carry both the count of
``cats_allowed = 0`` (``cats_disallowed_count``) and of ``cats_allowed = 1``
(``cats_allowed_count``) next to ``dogs_allowed = 1``, so neither reading of a
"cats" bar is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions.columns import REGION_KEY
from rentlens.operators.aggregates import (
    BED_COLUMNS,
    PET_COLUMNS,
    TYPE_COLUMNS,
    count_predicates,
    mean_from,
    mean_of,
)
from rentlens.operators.cleaning import filter_state
from rentlens.operators.ranking import bottom_k, top_k, top_k_within

TOP_K = 10


@dataclass(frozen=True)
class ReportSpec:
    """What one report computes.

    kind is 'lowest_mean', 'highest_mean' or 'counts'; measure names the averaged column
    of a ranked report, counts the count columns of a count report.
    """

    name: str
    key: str
    kind: str
    state: str | None = None
    measure: str | None = None
    counts: tuple[str, ...] = ()

    @property
    def value_columns(self) -> tuple[str, ...]:
        return (f"avg_{self.measure}",) if self.measure else self.counts

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key,) + self.value_columns

    @property
    def schema(self) -> T.StructType:
        value_type = T.DoubleType() if self.measure else T.LongType()
        return T.StructType(
            [T.StructField(self.key, T.StringType())]
            + [T.StructField(c, value_type) for c in self.value_columns]
        )


# The twelve reports of the batch job, in the order the job publishes them.
REPORTS: tuple[ReportSpec, ...] = (
    ReportSpec("cheapest_regions", REGION_KEY, "lowest_mean", measure="price"),
    ReportSpec("cheapest_states", "state", "lowest_mean", measure="price"),
    ReportSpec("cheapest_regions_ca", REGION_KEY, "lowest_mean", state="ca", measure="price"),
    ReportSpec("cheapest_regions_fl", REGION_KEY, "lowest_mean", state="fl", measure="price"),
    ReportSpec("type_counts_by_region_ca", REGION_KEY, "counts", state="ca", counts=TYPE_COLUMNS),
    ReportSpec("type_counts_by_state", "state", "counts", counts=TYPE_COLUMNS),
    ReportSpec("largest_homes_by_state", "state", "highest_mean", measure="sqfeet"),
    ReportSpec("largest_homes_by_region_ca", REGION_KEY, "highest_mean", state="ca", measure="sqfeet"),
    ReportSpec("bedroom_counts_by_region_ca", REGION_KEY, "counts", state="ca", counts=BED_COLUMNS),
    ReportSpec("bedroom_counts_by_state", "state", "counts", counts=BED_COLUMNS),
    ReportSpec("pet_counts_by_state", "state", "counts", counts=PET_COLUMNS),
    ReportSpec("pet_counts_by_region_ca", REGION_KEY, "counts", state="ca", counts=PET_COLUMNS),
)

REPORTS_BY_NAME = {spec.name: spec for spec in REPORTS}
REPORT_NAMES = tuple(spec.name for spec in REPORTS)


def _rank(spec: ReportSpec, grouped: DataFrame, k: int) -> DataFrame:
    metric = spec.value_columns[0]
    if spec.kind == "lowest_mean":
        return bottom_k(grouped, metric, spec.key, k)
    if spec.kind == "highest_mean":
        return top_k(grouped, metric, spec.key, k)
    return grouped


def build_report(listings: DataFrame, spec: ReportSpec, k: int = TOP_K) -> DataFrame:
    """Compute one report straight from cleaned listings: filter, one aggregate, rank."""
    df = filter_state(listings, spec.state) if spec.state else listings
    if spec.measure:
        aggs = [mean_of(spec.measure).alias(f"avg_{spec.measure}")]
    else:
        preds = count_predicates()
        aggs = [F.count_if(preds[c]).alias(c) for c in spec.counts]
    return _rank(spec, df.groupBy(spec.key).agg(*aggs), k)


def report_from_summary(summary: DataFrame, spec: ReportSpec, k: int = TOP_K, within: str | None = None) -> DataFrame:
    """Roll one report up from the additive (state, region_first) summary.

    With `within`, a column of the summary, there is one such report for each of its values.

    Only the sums the report needs are added up, and a mean is divided inside the same
    aggregate, so the plan is one filter, one aggregate and, for rankings, one top-k.
    """
    df = filter_state(summary, spec.state) if spec.state else summary
    if spec.measure:
        m = spec.measure
        aggs = [mean_from(F.sum(f"{m}_sum"), F.sum(f"{m}_count")).alias(f"avg_{m}")]
    else:
        aggs = [F.sum(c).alias(c) for c in spec.counts]
    if within is None:
        return _rank(spec, df.groupBy(spec.key).agg(*aggs), k)
    grouped = df.groupBy(within, spec.key).agg(*aggs)
    if not spec.measure:
        return grouped
    return top_k_within(grouped, within, f"avg_{spec.measure}", spec.key, k, spec.kind == "highest_mean").drop("rank")


def all_reports_from_summary(summary: DataFrame, k: int = TOP_K) -> dict[str, DataFrame]:
    """The twelve reports, each rolled up from one summary; cache the summary first."""
    return {spec.name: report_from_summary(summary, spec, k) for spec in REPORTS}


def cheapest_regions(listings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Regions with the lowest mean rent nationwide; one region name in several states is one group."""
    return build_report(listings, REPORTS_BY_NAME["cheapest_regions"], k)


def cheapest_states(listings: DataFrame, k: int = TOP_K) -> DataFrame:
    """States with the lowest mean rent."""
    return build_report(listings, REPORTS_BY_NAME["cheapest_states"], k)


def cheapest_regions_in_state(listings: DataFrame, state: str, k: int = TOP_K) -> DataFrame:
    """Regions of one state with the lowest mean rent."""
    spec = ReportSpec(f"cheapest_regions_{state}", REGION_KEY, "lowest_mean", state=state, measure="price")
    return build_report(listings, spec, k)


def type_counts_by_region(listings: DataFrame, state: str = "ca") -> DataFrame:
    """Listings of the four property types per region of one state."""
    spec = ReportSpec("type_counts", REGION_KEY, "counts", state=state, counts=TYPE_COLUMNS)
    return build_report(listings, spec)


def type_counts_by_state(listings: DataFrame) -> DataFrame:
    """Listings of the four property types per state, nationwide."""
    return build_report(listings, REPORTS_BY_NAME["type_counts_by_state"])


def largest_homes_by_state(listings: DataFrame, k: int = TOP_K) -> DataFrame:
    """States with the highest mean floor area."""
    return build_report(listings, REPORTS_BY_NAME["largest_homes_by_state"], k)


def largest_homes_by_region(listings: DataFrame, state: str = "ca", k: int = TOP_K) -> DataFrame:
    """Regions of one state with the highest mean floor area."""
    spec = ReportSpec("largest_homes", REGION_KEY, "highest_mean", state=state, measure="sqfeet")
    return build_report(listings, spec, k)


def bedroom_counts_by_region(listings: DataFrame, state: str = "ca") -> DataFrame:
    """Listings with 0 to 4 bedrooms per region of one state."""
    spec = ReportSpec("bedroom_counts", REGION_KEY, "counts", state=state, counts=BED_COLUMNS)
    return build_report(listings, spec)


def bedroom_counts_by_state(listings: DataFrame) -> DataFrame:
    """Listings with 0 to 4 bedrooms per state."""
    return build_report(listings, REPORTS_BY_NAME["bedroom_counts_by_state"])


def pet_counts_by_state(listings: DataFrame) -> DataFrame:
    """Listings by cat and dog policy per state."""
    return build_report(listings, REPORTS_BY_NAME["pet_counts_by_state"])


def pet_counts_by_region(listings: DataFrame, state: str = "ca") -> DataFrame:
    """Listings by cat and dog policy per region of one state."""
    spec = ReportSpec("pet_counts", REGION_KEY, "counts", state=state, counts=PET_COLUMNS)
    return build_report(listings, spec)


# DuckDB statements of the twelve reports over a view named listings (the cleaned
# table). Means are exact sums over counts; counts use FILTER so empty cells are 0.
def _ranked_sql(key: str, measure: str, state: str | None, descending: bool) -> str:
    where = f"WHERE state = '{state}' " if state else ""
    direction = "DESC" if descending else "ASC"
    return (
        f"SELECT {key}, CAST(sum({measure}) AS DOUBLE) / nullif(count({measure}), 0) AS avg_{measure} "
        f"FROM listings {where}GROUP BY {key} "
        f"ORDER BY avg_{measure} {direction} NULLS LAST, {key} LIMIT {TOP_K}"
    )


_COUNT_SQL_PREDICATES = {
    "apartment_count": "type = 'apartment'",
    "condo_count": "type = 'condo'",
    "duplex_count": "type = 'duplex'",
    "house_count": "type = 'house'",
    "beds_0": "beds = 0",
    "beds_1": "beds = 1",
    "beds_2": "beds = 2",
    "beds_3": "beds = 3",
    "beds_4": "beds = 4",
    "cats_disallowed_count": "cats_allowed = 0",
    "dogs_allowed_count": "dogs_allowed = 1",
    "cats_allowed_count": "cats_allowed = 1",
}


def _counts_sql(key: str, counts: tuple[str, ...], state: str | None) -> str:
    where = f"WHERE state = '{state}' " if state else ""
    cols = ", ".join(f"count(*) FILTER (WHERE {_COUNT_SQL_PREDICATES[c]}) AS {c}" for c in counts)
    return f"SELECT {key}, {cols} FROM listings {where}GROUP BY {key}"


def report_sql(spec: ReportSpec) -> str:
    """DuckDB SQL of one report over a view named listings."""
    if spec.measure:
        return _ranked_sql(spec.key, spec.measure, spec.state, spec.kind == "highest_mean")
    return _counts_sql(spec.key, spec.counts, spec.state)


REPORT_SQL = {spec.name: report_sql(spec) for spec in REPORTS}
