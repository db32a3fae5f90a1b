"""The batch report job: clean once, summarise once, publish twelve reports.

Rather than rescanning and recleaning the input for every report, the cleaned
rows are aggregated once into the additive (state, region_first) summary, a table as
small as the number of regions; it is cached and every report is rolled up from it, so
the input is scanned once for all twelve outputs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from rentlens.operators.aggregates import listing_summary
from rentlens.operators.cleaning import clean_listings
from rentlens.operators.shaping import stack_reports
from rentlens.plans.reports import REPORTS, REPORTS_BY_NAME, TOP_K, all_reports_from_summary, build_report
from rentlens.sources.sinks import read_reports, read_versions, write_reports


def compute_reports(listings: DataFrame, k: int = TOP_K) -> tuple[dict[str, DataFrame], DataFrame]:
    """The twelve reports over cleaned `listings`, and the cached summary they share.

    The caller unpersists the returned summary when the reports are no longer needed.
    """
    summary = listing_summary(listings).persist(StorageLevel.MEMORY_AND_DISK)
    return all_reports_from_summary(summary, k), summary


def all_reports(listings: DataFrame, k: int = TOP_K) -> dict[str, DataFrame]:
    """The twelve reports over cleaned `listings`, each its own plan with no shared cache.

    Each report then scans the listings itself; use compute_reports to build all twelve
    from one scan when they are computed together.
    """
    return {spec.name: build_report(listings, spec, k) for spec in REPORTS}


def reports_long(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack reports in long form (report, category, series, value)."""
    return stack_reports({name: (df, REPORTS_BY_NAME[name].key) for name, df in reports.items()})


def publish_listing_reports(raw: DataFrame, out_dir: str, k: int = TOP_K) -> dict[str, str]:
    """Clean `raw`, compute the twelve reports and write each to ``out_dir/<name>``.

    A rerun replaces each report's folder whole and leaves every other folder alone.
    Returns report name -> path.
    """
    reports, summary = compute_reports(clean_listings(raw), k)
    try:
        summary.count()  # fill the cache once before the report writes run side by side
        return write_reports(reports, out_dir)
    finally:
        summary.unpersist()


def read_published_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The twelve published reports read back and stacked in long form."""
    schemas = {spec.name: spec.schema for spec in REPORTS}
    return reports_long(read_reports(spark, out_dir, list(schemas), schemas=schemas))


def read_newest_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of each of the twelve reports, stacked in long form. Works while a job publishes."""
    return reports_long(read_versions(spark, out_dir, {spec.name: spec.schema for spec in REPORTS}))
