"""Listing export files: records from numbered lines, quarantine and the report job on CSV."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.cleaning import clean_export_records
from rentlens.operators.csv_records import assemble_records, field_count, parse_records
from rentlens.plans.batch import compute_reports
from rentlens.sources.sinks import write_reports
from rentlens.sources.tables import EXPORT_COLUMNS, EXPORT_SCHEMA

STORED_RECORDS = "file_name string, first_line_no long, n_fields int, record string, malformed boolean"


def export_records(lines: DataFrame) -> DataFrame:
    """Export lines (file_name, line_no, line) parsed into the 22 text columns."""
    return parse_records(assemble_records(lines), EXPORT_SCHEMA)


def store_records(lines: DataFrame, out_dir: str) -> None:
    """Write all export records to `out_dir`, malformed ones in a partition of their own.

    A record is malformed when its number of fields differs from the header's. Both kinds
    are written in one pass as (file_name, first_line_no, n_fields, record).
    """
    n_fields = field_count(F.col("record"))
    records = assemble_records(lines).where(~F.col("is_header")).withColumn("n_fields", n_fields)
    stored = records.select(
        "file_name", "first_line_no", "n_fields", "record", (F.col("n_fields") != len(EXPORT_COLUMNS)).alias("malformed")
    )
    stored.write.mode("overwrite").partitionBy("malformed").parquet(out_dir)


def read_malformed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined records of a folder written by store_records."""
    return spark.read.schema(STORED_RECORDS).parquet(out_dir).where("malformed").drop("malformed")


def read_well_formed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The well-formed records of a folder written by store_records, parsed into the 22 text columns."""
    stored = spark.read.schema(STORED_RECORDS).parquet(out_dir).where("not malformed")
    return parse_records(stored.withColumn("is_header", F.lit(False)), EXPORT_SCHEMA)


def publish_export_reports(records: DataFrame, out_dir: str, publish: Callable[[dict, str], dict] = write_reports) -> dict[str, str]:
    """Clean export records and publish the twelve reports below `out_dir`, by `publish`."""
    reports, summary = compute_reports(clean_export_records(records))
    try:
        summary.count()  # fill the cache once before the report writes run side by side
        return publish(reports, out_dir)
    finally:
        summary.unpersist()
