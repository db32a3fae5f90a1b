"""Cleaned listings appended from a stream, exactly once.

Cleaning is row-local, so the stream needs no state: each micro-batch's cleaned rows go
to Spark's file sink, whose commit log in the output folder records which files belong
to committed batches. Readers of the folder see only committed files, and a batch that
is replayed after a restart is not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators.cleaning import clean_listings


def start_clean_append(raw_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append the cleaned rows of `raw_stream` to the Parquet table at `out_dir`."""
    writer = (
        clean_listings(raw_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", out_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
