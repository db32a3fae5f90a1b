"""Sources and sinks: Parquet tables, listing CSV files and published reports."""

from rentlens.sources.sinks import (
    publish_versions,
    read_reports,
    read_versions,
    report_path,
    write_report,
    write_reports,
)
from rentlens.sources.tables import (
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    read_listing_export,
    read_listing_export_default,
    read_listings,
    read_table,
    table_path,
)

__all__ = [
    "EXPORT_COLUMNS",
    "EXPORT_SCHEMA",
    "publish_versions",
    "read_listing_export",
    "read_listing_export_default",
    "read_listings",
    "read_reports",
    "read_table",
    "read_versions",
    "report_path",
    "table_path",
    "write_report",
    "write_reports",
]
