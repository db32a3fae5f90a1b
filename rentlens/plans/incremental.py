"""Reports refreshed from daily crawl batches, each batch counted exactly once.

The crawl arrives in batches, one per UTC calendar day of ``scraped_at``. Between runs
the job keeps three small tables in its state folder:

* ``partials``: the additive (state, region_first) summary of each processed day,
  partitioned by run and day;
* ``commits``: the raw rows each committed day had and the run whose partial counts, appended
  only after that partial is written; a day counts only once it is in the commit log;
* ``published``: the days whose reports are published, with the raw rows up to that day.

A run scans the pending days of the input once, writes their partials and commits them.
It then publishes the twelve reports as they stand after every newly committed day, all
days in one job, and the reports as they stand now under their own names. Both come from
the partials, which are as small as days times regions, so the crawl is not read again.

A day is pending until it is committed, and again when the input has more rows of it than
its last commit; the new run's partial then counts instead of the old one, and the reports of
that day and all later ones are published anew. A run that stops before its commit leaves no
trace in the reports; the next run recomputes the same days, so nothing is lost or counted
twice. The twelve reports' own names show the last committed day. Partials that no commit
names are never read; a retention rule of the storage may delete them. A run that stops before it has published is caught up
by the next. ``max_batches`` bounds how many days one run takes on.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions.columns import REGION_KEY
from rentlens.operators.aggregates import SUMMARY_COLUMNS, rollup_summary, summary_aggregates
from rentlens.operators.cleaning import clean_listings
from rentlens.operators.shaping import stack_reports
from rentlens.plans.reports import REPORTS, all_reports_from_summary, report_from_summary
from rentlens.sources.sinks import write_reports

DAYS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("n_rows", T.LongType()), T.StructField("run", T.StringType()), T.StructField("logged_at", T.TimestampType())])
PARTIALS_SCHEMA = "state string, region_first string, " + ", ".join(f"{c} long" for c in SUMMARY_COLUMNS) + ", run string, day date"


def utc_day(ts: str = "scraped_at"):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def _logged_days(spark: SparkSession, path: str) -> DataFrame:
    """The days in the log at `path`, each with its highest row count and the run that logged it."""
    try:
        log = spark.read.schema(DAYS_SCHEMA).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], DAYS_SCHEMA)
    return log.groupBy("day").agg(F.max("n_rows").alias("n_rows"), F.max_by("run", "n_rows").alias("run"))


def _log_days(spark: SparkSession, path: str, days: dict, run: str | None = None) -> None:
    """Append `days` and their row counts to the log at `path` in one file."""
    rows = spark.createDataFrame(list(days.items()), "day date, n_rows long").withColumn("run", F.lit(run).cast("string")).withColumn("logged_at", F.current_timestamp())
    rows.coalesce(1).write.mode("append").parquet(path)


def committed_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """The days that count, with the raw rows they had and the run that has their partial summary."""
    return _logged_days(spark, f"{state_dir}/commits")


def pending_batches(raw: DataFrame, state_dir: str, max_batches: int | None = None) -> tuple[DataFrame, dict]:
    """Rows of the first `max_batches` pending days of `raw`, and those days' row counts in order.

    The days are collected to the driver; there is one entry per calendar day.
    """
    dated = raw.where("scraped_at is not null").withColumn("day", utc_day("scraped_at"))
    found = dated.groupBy("day").agg(F.count("*").alias("found"))
    pending = found.join(committed_days(raw.sparkSession, state_dir), "day", "left").where("n_rows is null or found > n_rows")
    days = {r["day"]: r["found"] for r in pending.orderBy("day").collect()[:max_batches]}
    return dated.where(F.col("day").isin(list(days))), days


def write_pending_partials(raw: DataFrame, state_dir: str, max_batches: int | None = None) -> tuple[str, dict]:
    """Write partials of pending days without committing them (the first half of a run).

    Returns the run's name and the row counts of its days.
    """
    run = uuid.uuid4().hex
    batch, days = pending_batches(raw, state_dir, max_batches)
    if days:
        partial = clean_listings(batch).groupBy("day", "state", REGION_KEY).agg(*summary_aggregates())
        partial.hint("rebalance", "day").write.partitionBy("day").parquet(f"{state_dir}/partials/run={run}")
    return run, days


def commit_days(spark: SparkSession, state_dir: str, run: str, days: dict) -> None:
    """Commit `days` with their row counts; the partials of `run` count for them from now on."""
    _log_days(spark, f"{state_dir}/commits", days, run)


def refresh_reports(raw: DataFrame, state_dir: str, out_dir: str, max_batches: int | None = None) -> list:
    """Process the pending day batches of `raw`, all of the crawl so far, and publish the reports.

    Returns the days committed by this run, in order.
    """
    spark = raw.sparkSession
    run, days = write_pending_partials(raw, state_dir, max_batches)
    if days:
        commit_days(spark, state_dir, run, days)
    publish_each_day(spark, state_dir, out_dir)
    publish_committed(spark, state_dir, out_dir)
    return list(days)


def committed_partials(spark: SparkSession, state_dir: str) -> DataFrame:
    """The partial summaries of the committed days; none before the first is written."""
    try:
        partials = spark.read.schema(PARTIALS_SCHEMA).parquet(f"{state_dir}/partials")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PARTIALS_SCHEMA)
    return partials.join(committed_days(spark, state_dir), on=["day", "run"], how="left_semi").drop("run")


def publish_committed(spark: SparkSession, state_dir: str, out_dir: str) -> dict[str, str]:
    """Publish the twelve reports over all committed days, each under its own name.

    Before any day is committed the reports are published empty, with their columns.
    """
    summary = rollup_summary(committed_partials(spark, state_dir), ["state", REGION_KEY]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary.count()  # fill the cache once before the report writes run side by side
        return write_reports(all_reports_from_summary(summary), out_dir)
    finally:
        summary.unpersist()


def summary_after_each_day(partials: DataFrame, days: list, wanted: list) -> DataFrame:
    """The (state, region_first) summary of all `partials` up to each of the `wanted` days.

    `days` are all days of the partials in order. A region's running sums hold from a day
    it has rows on until the next such day, and are repeated for the days between.
    """
    spark = partials.sparkSession
    numbered = spark.createDataFrame([(day, i) for i, day in enumerate(days)], "day date, n int")
    region = Window.partitionBy("state", REGION_KEY).orderBy("n")
    so_far = region.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = partials.join(numbered, "day").select(
        "state",
        REGION_KEY,
        *[F.sum(c).over(so_far).alias(c) for c in SUMMARY_COLUMNS],
        F.greatest("n", F.lit(days.index(wanted[0]))).alias("first"),
        (F.lead("n", 1, len(days)).over(region) - 1).alias("last"),
    )
    held = running.where("first <= last").withColumn("n", F.explode(F.sequence("first", "last"))).drop("first", "last")
    return held.join(numbered.where(F.col("day").isin(wanted)), "n").drop("n")


def publish_each_day(spark: SparkSession, state_dir: str, out_dir: str) -> list:
    """Publish the reports as they stand after each committed day that lacks them; returns those days.

    They go to ``out_dir/reports_by_day`` in long form, one partition per day. Days are
    handled on the driver; there is one entry per calendar day.
    """
    committed = [(r["day"], r["n_rows"]) for r in committed_days(spark, state_dir).orderBy("day").collect()]
    days = [day for day, _ in committed]
    rows_so_far = dict(zip(days, accumulate(n for _, n in committed)))
    published = {r["day"]: r["n_rows"] for r in _logged_days(spark, f"{state_dir}/published").collect()}
    wanted = [day for day in days if published.get(day) != rows_so_far[day]]
    if not wanted:
        return []
    summary = summary_after_each_day(committed_partials(spark, state_dir), days, wanted).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = {spec.name: (report_from_summary(summary, spec, within="day"), spec.key) for spec in REPORTS}
        (
            stack_reports(reports, keep=["day"])
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{out_dir}/reports_by_day")
        )
    finally:
        summary.unpersist()
    _log_days(spark, f"{state_dir}/published", {day: rows_so_far[day] for day in wanted})
    return wanted
