"""Export CSV files picked up as they land in a watched folder.

Spark's file source records every file it has read in the checkpoint, so each file is
parsed once, also across restarts, and a file that lands late is read in a later
micro-batch. Files are parsed with the same multi-line rules as the batch reader, and
the records are appended to a Parquet table through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentlens.sources.tables import EXPORT_SCHEMA


def export_file_stream(spark: SparkSession, watch_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Records of the export files landing in `watch_dir`, as 22 text columns.

    Up to `files_per_batch` files that have landed are read side by side in one micro-batch.
    """
    return (
        spark.readStream.schema(EXPORT_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(watch_dir)
    )


def start_export_ingest(spark: SparkSession, watch_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append the records of every newly landed export file to `out_dir`."""
    writer = (
        export_file_stream(spark, watch_dir)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", out_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
