"""Jobs over the listing export files, given as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans.batch import read_newest_reports, read_published_reports
from rentlens.plans.exports import export_records, publish_export_reports, read_malformed, store_records
from rentlens.session import job_dir
from rentlens.sources.sinks import publish_versions
from rentlens.sources.tables import read_listings, read_table


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export files as (file_name, line_no, line)."""
    return read_table(spark, tables_dir, "export_lines")


def read_listing_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export record as 22 text columns, quoted line breaks kept."""
    return export_records(export_lines(spark, tables_dir))


def export_malformed_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the export records, those with the wrong number of fields apart, and return the latter."""
    out_dir = out_dir or job_dir(spark, "export-records", tables_dir)
    store_records(export_lines(spark, tables_dir), out_dir)
    return read_malformed(spark, out_dir).select("file_name", "first_line_no", "n_fields")


def csv_listing_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report job on the export records: publish the twelve reports, read them back long."""
    out_dir = out_dir or job_dir(spark, "csv-listing-reports", tables_dir)
    publish_export_reports(read_listing_export(spark, tables_dir), out_dir)
    return read_published_reports(spark, out_dir)


def csv_file_reports(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """The report job on listing CSV files with a header: publish the twelve reports, read them back long.

    `csv_path` is one file or a folder of them; each is read by one task, since a quoted field may hold line
    breaks. Every report gets a folder of its name in `out_dir`. A later run adds a new version there, which
    readers then take, so a report can be read at any moment; nothing else in `out_dir` changes.
    """
    out_dir = out_dir or job_dir(spark, "csv-file-reports", csv_path)
    records = read_listings(spark, csv_path, inferSchema=False, multiLine=True, escape='"')
    publish_export_reports(records, out_dir, publish_versions)
    return read_newest_reports(spark, out_dir)
