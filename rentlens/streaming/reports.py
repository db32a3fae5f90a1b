"""Reports kept current from a stream of raw listing rows.

Each arriving row is cleaned on its own (the cleaning is row-local), then added to the
running (state, region_first) summary that Structured Streaming keeps in its state
store and checkpoint. The summary is as small as the number of regions, so each
micro-batch emits it whole (complete mode) and every report is rolled up from it and
republished, replacing the previous version. A restart resumes from the checkpoint:
rows of committed batches are never counted again, and a batch replayed after a failure
rewrites the same outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators.aggregates import listing_summary
from rentlens.operators.cleaning import clean_listings
from rentlens.plans.analytics import summary_to_state_summary
from rentlens.plans.reports import REPORTS, report_from_summary
from rentlens.sources.sinks import write_reports
from rentlens.streaming.state import small_state

SummaryReport = Callable[[DataFrame], DataFrame]


def listing_row_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """Raw listing rows as a stream of Parquet files landing in `source_dir`.

    Up to `files_per_batch` files that have landed are read side by side in one micro-batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def running_summary(raw_stream: DataFrame) -> DataFrame:
    """The additive per (state, region_first) summary of all cleaned rows received so far."""
    return listing_summary(clean_listings(raw_stream))


def summary_reports() -> dict[str, SummaryReport]:
    """Every report that can be rolled up from the running summary, by name."""
    reports: dict[str, SummaryReport] = {
        spec.name: (lambda summary, spec=spec: report_from_summary(summary, spec)) for spec in REPORTS
    }
    reports["state_summary"] = summary_to_state_summary
    return reports


def publish_from_summary(out_dir: str, reports: Mapping[str, SummaryReport]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that rolls `reports` up from the batch's summary and publishes them."""

    def publish(summary: DataFrame, batch_id: int) -> None:
        # In one partition, the few rows need no shuffle for a report. A streaming batch's shuffles keep all their partitions,
        # and the task that writes a report would hold a hash table for each.
        summary = summary.repartition(1).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            summary.count()  # fill the cache once before the report writes run side by side
            write_reports({name: build(summary) for name, build in reports.items()}, out_dir)
        finally:
            summary.unpersist()

    return publish


def start_report_stream(
    raw_stream: DataFrame,
    checkpoint_dir: str,
    out_dir: str,
    reports: Mapping[str, SummaryReport] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps `reports` (default: all) current below `out_dir`.

    With `available_now` the query processes what has landed, in micro-batches, and
    stops; started again later it resumes from `checkpoint_dir`. Otherwise it runs
    continuously on a `processing_time` trigger.
    """
    writer = (
        running_summary(raw_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish_from_summary(out_dir, reports or summary_reports()))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with small_state(raw_stream.sparkSession):
        return writer.start()
