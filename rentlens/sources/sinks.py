"""Publishing report tables.

Each report is written under its own name below a base folder. A rerun replaces that
name's output whole (Spark's overwrite of exactly ``base/<name>``) and touches nothing
else, so the base folder may also hold the input or other jobs' outputs.

Where readers must find a report at any moment, it is published in versions instead: every
run adds a folder ``base/<name>/version=<n>-<run>`` and removes nothing, and readers take the newest
one. Older versions are no longer read once no reader uses them; a retention rule of the
storage may delete them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def report_path(base_path: str, name: str) -> str:
    """Location of report `name` below `base_path`."""
    if not name or "/" in name or name.startswith("."):
        raise ValueError(f"invalid report name {name!r}")
    return f"{base_path.rstrip('/')}/{name}"


def write_report(df: DataFrame, base_path: str, name: str, format: str = "parquet", mode: str = "overwrite") -> str:
    """Write one report to ``base_path/name``; returns the path written.

    Spark removes the earlier output when the write begins and marks the new one with
    _SUCCESS when it is whole; a stopped write is replaced whole by the next one. Readers
    of a live report should wait for that mark. CSV output keeps leading and trailing
    spaces, which are part of region keys.
    """
    path = report_path(base_path, name)
    writer = df.coalesce(1).write.mode(mode).format(format)
    if format == "csv":
        writer = writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        )
    writer.save(path)
    return path


def write_reports(
    reports: Mapping[str, DataFrame],
    base_path: str,
    format: str = "parquet",
    mode: str = "overwrite",
    parallelism: int = 8,
) -> dict[str, str]:
    """Publish every report under its own name; returns name -> path.

    Report jobs are small and independent, so up to `parallelism` of them are submitted
    at once from driver threads and share the cluster's cores.
    """
    if parallelism <= 1 or len(reports) <= 1:
        return {name: write_report(df, base_path, name, format, mode) for name, df in reports.items()}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(write_report, df, base_path, name, format, mode) for name, df in reports.items()}
        return {name: f.result() for name, f in futures.items()}


def read_reports(
    spark: SparkSession,
    base_path: str,
    names: Iterable[str],
    format: str = "parquet",
    schemas: Mapping[str, T.StructType] | None = None,
) -> dict[str, DataFrame]:
    """Read published reports back, name -> DataFrame; known schemas skip inference."""
    out = {}
    for name in names:
        reader = spark.read.format(format)
        if schemas and name in schemas:
            reader = reader.schema(schemas[name])
        out[name] = reader.load(report_path(base_path, name))
    return out


def newest_version(spark: SparkSession, base_path: str, name: str) -> str | None:
    """The newest whole version of report `name`, or None before the first.

    A version is one file, which appears at once when it is whole.
    """
    try:
        files = spark.read.schema("version string").option("recursiveFileLookup", True).parquet(report_path(base_path, name)).inputFiles()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    versions = (re.search(r"/version=([0-9]{8}-[0-9a-f]+)/[^/]+$", file) for file in files)
    return max((found[1] for found in versions if found), default=None)


def publish_version(df: DataFrame, base_path: str, name: str) -> str:
    """Add a version of one report, which replaces the one before it for readers; returns its path."""
    newest = newest_version(df.sparkSession, base_path, name)
    number = int(newest.split("-")[0]) + 1 if newest else 1
    path = f"{report_path(base_path, name)}/version={number:08d}-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.parquet(path)
    return path


def publish_versions(reports: Mapping[str, DataFrame], base_path: str, parallelism: int = 8) -> dict[str, str]:
    """Add a version of every report, up to `parallelism` at once; returns name -> path."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(zip(reports, pool.map(lambda name: publish_version(reports[name], base_path, name), reports)))


def read_versions(spark: SparkSession, base_path: str, schemas: Mapping[str, T.StructType]) -> dict[str, DataFrame]:
    """The newest version of every published report in `schemas`, name -> DataFrame."""
    out = {}
    for name, schema in schemas.items():
        newest = newest_version(spark, base_path, name)
        if newest is None:
            raise FileNotFoundError(f"no report {name} below {base_path}")
        out[name] = spark.read.schema(schema).parquet(f"{report_path(base_path, name)}/version={newest}")
    return out
